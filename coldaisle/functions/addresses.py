"""Validation and normalization of IP and MAC addresses."""

from __future__ import annotations

from coldaisle.functions.text import matches

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_GROUP = r"[0-9A-Fa-f]{1,4}"

# "::" replaces at least one group, so a compressed address has at most seven explicit groups, or five before
# an embedded IPv4 address. The negative lookaheads enforce these limits.
_IPV6 = "|".join(
    (
        rf"(?:{_GROUP}:){{7}}{_GROUP}",
        rf"(?:{_GROUP}:){{6}}{_IPV4}",
        rf"(?!(?::*+{_GROUP}+){{8}})(?:{_GROUP}(?::{_GROUP})*+)?::(?:{_GROUP}(?::{_GROUP})*+)?",
        rf"(?!(?::*+{_GROUP}+){{7}})(?:{_GROUP}(?::{_GROUP})*+)?::(?:{_GROUP}:)*+{_IPV4}",
    )
)
_IP_WITH_PREFIX = rf"{_IPV4}(?:/(?:3[0-2]|[12]?[0-9]))?|(?:{_IPV6})(?:/(?:12[0-8]|1[01][0-9]|[1-9]?[0-9]))?"
_MAC = r"[0-9A-Fa-f]{2}(?:[:-][0-9A-Fa-f]{2}){5}"


def is_ip(text: str) -> str:
    """Check whether the string is an IPv4 or IPv6 address with an optional ``/prefix``."""
    return matches(text, _IP_WITH_PREFIX)


def as_mac(text: str) -> str:
    """Normalize a MAC address to lowercase, colon-separated form, or return null if it is invalid."""
    return f"IF({matches(text, _MAC)}, replace(lower({text}), '-', ':'), NULL)"


def with_host_prefix(address: str) -> str:
    """Convert an address to CIDR notation, appending ``/32`` or ``/128`` if it has no prefix."""
    prefix = f"CASE WHEN contains({address}, '/') THEN '' WHEN contains({address}, ':') THEN '/128' ELSE '/32' END"
    return f"concat({address}, {prefix})"
