"""Find email addresses, IP addresses, card numbers and phone numbers in linear time.

Matches are leftmost and don't overlap within a kind. A match that fails validation is discarded
entirely.
"""

import re
import string
from collections.abc import Iterator

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")


def find_identifiers(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` spans, sorted by start, then in ``IDENTIFIER_KINDS`` order."""
    spans = (
        [("email", *span) for span in _find_email_spans(text)] if "@" in text else []
    )
    if any(digit in text for digit in string.digits):
        checks = (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        )
        for kind, pattern, is_valid in checks:
            spans += [
                (kind, *hit.span())
                for hit in pattern.finditer(text)
                if is_valid(hit[0])
            ]
    return sorted(spans, key=lambda span: span[1])


def normalize_identifier(kind: str, value: str) -> str:
    """Return the canonical ``kind:value`` form of an identifier."""
    return f"{kind}:{_extract_digits(value) if kind in ('card', 'phone') else value.lower()}"


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the ``(start, end)`` span of each email address.

    Scanning outward from the @ avoids rescanning long runs of letters that aren't followed by one.
    """
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start() + 1


def _extract_digits(value: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", value)


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    """Check that the value has 14 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(value)
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_phone(value: str) -> bool:
    return 10 <= len(_extract_digits(value)) <= 15
