"""Spark jobs that detect unused services in a registry, send expiry warnings and retire the services."""

from fallow.policy import DEFAULT_POLICY, MailSettings, Policy

__all__ = ["DEFAULT_POLICY", "MailSettings", "Policy"]
