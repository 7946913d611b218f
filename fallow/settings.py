"""The settings file of the command line. ``settings.example.toml`` shows every entry."""

import os
import tomllib
from collections.abc import Mapping
from datetime import datetime
from typing import Any

from fallow.policy import MailSettings, Policy
from fallow.sources.database import Database
from fallow.sources.mail import SmtpRelay

SECTIONS = ("policy", "mail", "database", "smtp")


class Settings:
    """Configuration loaded from a TOML file. All sections are optional.

    Passwords are read from the environment variable named by each section's ``password_env``.
    """

    def __init__(self, path: str | None = None) -> None:
        self._sections: dict[str, dict] = {}
        if path:
            with open(path, "rb") as file:
                self._sections = tomllib.load(file)
        unknown_sections = sorted(set(self._sections) - set(SECTIONS))
        if unknown_sections:
            raise ValueError(
                f"unknown section(s) in {path}: {', '.join(unknown_sections)}"
            )

    def policy(
        self,
        as_of: datetime,
        policy_overrides: Mapping[str, Any],
        mail_overrides: Mapping[str, Any],
    ) -> Policy:
        """Build the policy for ``as_of``. Overrides take precedence over values from the file."""
        mail_settings = self._build(MailSettings, "mail", mail_overrides)
        return self._build(
            Policy,
            "policy",
            {**policy_overrides, "as_of": as_of, "mail": mail_settings},
        )

    def database(self) -> Database | None:
        """Return the source database, or None if it is not configured."""
        return (
            self._build(Database, "database", {})
            if "database" in self._sections
            else None
        )

    def relay(self) -> SmtpRelay | None:
        """Return the SMTP relay, or None if it is not configured."""
        return self._build(SmtpRelay, "smtp", {}) if "smtp" in self._sections else None

    def _build[T](
        self, config_class: type[T], section: str, overrides: Mapping[str, Any]
    ) -> T:
        kwargs = {**self._sections.get(section, {}), **overrides}
        kwargs = {
            key: tuple(value) if isinstance(value, list) else value
            for key, value in kwargs.items()
        }
        if env_var := kwargs.pop("password_env", None):
            if env_var not in os.environ:
                raise ValueError(
                    f"[{section}] takes its password from {env_var}, which is not set"
                )
            kwargs["password"] = os.environ[env_var]
        try:
            return config_class(**kwargs)
        except TypeError as error:
            raise ValueError(f"bad entry in [{section}]: {error}") from error
