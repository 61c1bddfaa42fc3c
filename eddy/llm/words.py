"""Words of a text as UTF-8 bytes."""

from __future__ import annotations

#: ASCII letters lower-cased, digits and all bytes of other characters kept, the rest a space.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return text.translate(PLAIN).split()
