"""Word normalisation shared by decontamination and search.

A word is a maximal run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
Processing UTF-8 bytes yields the same words as processing characters and is several times faster.
"""

# Maps each byte of a word to its lower-case form, and every other byte to a space.
NORMALISATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()


def normalise_text(data: bytes) -> bytes:
    """Lower-case words and replace all other bytes with spaces, preserving byte offsets."""
    return data.translate(NORMALISATION_TABLE)
