"""Email message construction and delivery transports. This module runs on Spark executors."""

import re
import smtplib
import ssl
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, field
from email.headerregistry import Address
from email.message import EmailMessage
from email.policy import SMTP
from email.utils import formatdate
from typing import Protocol
from uuid import uuid4

from pyarrow import fs

SENT = "sent"
REFUSED = "refused"
DEFERRED = "deferred"
EXPIRED = "expired"

ADDRESS_PATTERN = r"[A-Za-z0-9.!#$%&'*+/=?^_`{|}~-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*"

SendFn = Callable[[EmailMessage], None]


class MessageRejectedError(Exception):
    """Raised when a message is rejected. The failure is retryable unless ``permanent`` is set."""

    def __init__(self, reason: str, permanent: bool) -> None:
        super().__init__(reason)
        self.permanent = permanent


class Transport(Protocol):
    """Interface for delivering messages to a mail server."""

    def connect(self) -> AbstractContextManager[SendFn]:
        """Open a connection and yield a function that sends one message or raises :class:`MessageRejectedError`."""


class SharedFolder:
    """Stores small files in a folder accessible to all executors, given as an absolute path or a URI."""

    def __init__(self, location: str) -> None:
        self._files, self._path = fs.FileSystem.from_uri(location)
        self._files.create_dir(self._path)

    def put(self, name: str, content: bytes) -> None:
        """Write to a temporary file, then rename it to ``name`` so that readers never see a partial write."""
        temp_path = f"{self._path}/.{uuid4().hex}"
        with self._files.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        self._files.move(temp_path, f"{self._path}/{name}")


class SentMarkers(SharedFolder):
    """Stores a marker file with the ID of each sent notice. IDs are hashes, so prefix subfolders fill evenly."""

    def _subfolder(self, notice_id: str) -> str:
        return f"{self._path}/{notice_id[:3]}"

    def __contains__(self, notice_id: str) -> bool:
        return (
            self._files.get_file_info(f"{self._subfolder(notice_id)}/{notice_id}").type
            == fs.FileType.File
        )

    def add(self, notice_id: str) -> None:
        """Mark a notice as sent."""
        self._files.create_dir(self._subfolder(notice_id))
        with self._files.open_output_stream(
            f"{self._subfolder(notice_id)}/{notice_id}", compression=None
        ) as stream:
            stream.write(notice_id.encode())


@dataclass(frozen=True)
class PickupFolder:
    """Writes each message as an ``.eml`` file to the mail server's pickup folder."""

    location: str

    @contextmanager
    def connect(self) -> Iterator[SendFn]:
        """See :class:`Transport`."""
        folder = SharedFolder(self.location)
        yield lambda message: folder.put(
            f"{message['X-Notice-Id']}.eml", message.as_bytes()
        )


@dataclass(frozen=True)
class SmtpRelay:
    """Submits messages to an SMTP server. ``security`` is ``ssl``, ``starttls`` or ``none``."""

    host: str
    port: int = 465
    security: str = "ssl"
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    timeout_seconds: float = 60

    def __post_init__(self) -> None:
        if self.security not in ("ssl", "starttls", "none"):
            raise ValueError(
                f"security must be ssl, starttls or none, not {self.security!r}"
            )

    @contextmanager
    def connect(self) -> Iterator[SendFn]:
        """See :class:`Transport`."""
        ssl_context = ssl.create_default_context()
        if self.security == "ssl":
            server = smtplib.SMTP_SSL(
                self.host, self.port, timeout=self.timeout_seconds, context=ssl_context
            )
        else:
            server = smtplib.SMTP(self.host, self.port, timeout=self.timeout_seconds)
        with server:
            if self.security == "starttls":
                server.starttls(context=ssl_context)
            if self.user:
                server.login(self.user, self.password or "")
            yield lambda message: _send_smtp_message(server, message)


def _send_smtp_message(server: smtplib.SMTP, message: EmailMessage) -> None:
    try:
        server.send_message(message)
    except smtplib.SMTPRecipientsRefused as error:
        code = min(code for code, _ in error.recipients.values())
        raise MessageRejectedError(
            f"recipient refused with code {code}", permanent=code >= 500
        ) from error
    except smtplib.SMTPDataError as error:
        raise MessageRejectedError(
            f"message refused with code {error.smtp_code}",
            permanent=error.smtp_code >= 500,
        ) from error


def _build_header_address(name: str, address: str) -> Address:
    """Build a header address, sanitizing line breaks and encoded words in ``name`` to prevent header injection."""
    local_part, _, domain = address.rpartition("@")
    return Address(" ".join(name.replace("=?", "= ?").split()), local_part, domain)


def recipients(to_address: str) -> list[str]:
    """Parse distinct valid addresses from a registry value, handling whitespace, commas and ``mailto:`` prefixes."""
    addresses = (part.strip().removeprefix("mailto:") for part in to_address.split(","))
    return list(
        dict.fromkeys(
            address for address in addresses if re.fullmatch(ADDRESS_PATTERN, address)
        )
    )


def build_message(notice: dict) -> EmailMessage:
    """Build the email for an outbox row, with a deterministic ``Message-ID``."""
    addresses = recipients(notice["to_address"])
    if not addresses:
        raise MessageRejectedError("no valid address", permanent=True)
    sender = _build_header_address(notice["from_name"], notice["from_address"])
    message = EmailMessage(policy=SMTP)
    message["From"] = sender
    message["To"] = [
        _build_header_address(notice["to_name"], address) for address in addresses
    ]
    message["Subject"] = notice["subject"]
    message["Date"] = formatdate()
    message["Message-ID"] = f"<{notice['notice_id']}@{sender.domain}>"
    message["X-Notice-Id"] = notice["notice_id"]
    message["Auto-Submitted"] = "auto-generated"
    message.set_content(notice["body"], cte="quoted-printable")
    return message


def send_notices(
    notices: Iterable[dict], transport: Transport, markers_location: str
) -> Iterator[dict]:
    """Send the notices over one connection and yield ``notice_id, status, detail`` for each.

    A marker is written as soon as a message is accepted, and notices with a marker are skipped, so a
    retried task does not resend messages from an earlier attempt.
    """
    sent_markers = SentMarkers(markers_location)
    with ExitStack() as stack:
        send = None
        for notice in notices:
            status, detail = SENT, None
            if notice["notice_id"] not in sent_markers:
                try:
                    message = build_message(notice)
                    send = send or stack.enter_context(transport.connect())
                    send(message)
                except MessageRejectedError as error:
                    status, detail = REFUSED if error.permanent else DEFERRED, str(
                        error
                    )
                else:
                    sent_markers.add(notice["notice_id"])
            yield {"notice_id": notice["notice_id"], "status": status, "detail": detail}
