r"""Pre-tokenization for byte-level BPE: split texts into the pre-tokens within which merges apply.

Produces the same matches as the standard regex, using vectorised comparisons of adjacent bytes instead of a scan:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import numpy as np

OTHER, LETTER, NUMBER, SPACE = range(4)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def find_pretoken_boundaries(
    content: bytes, text_offsets: np.ndarray, char_classes: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token boundaries over the byte offsets of UTF-8 `content`, including the end offset.

    `text_offsets` marks where the texts in `content` start and end, and `char_classes` maps every code point
    to its character class.
    """
    data = np.frombuffer(content + bytes(3), np.uint8)
    byte_classes = _classify_bytes(content, char_classes)
    is_text_boundary = np.zeros(len(data), bool)
    is_text_boundary[text_offsets] = True
    is_boundary = is_text_boundary[: len(content) + 1].copy()
    is_boundary[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last whitespace character before a word, and attach it to the word if it is a plain space.
    last_space = np.flatnonzero(
        (byte_classes == SPACE)
        & (is_boundary[1:] > is_text_boundary[1 : len(is_boundary)])
    )
    is_boundary[last_space + 1] = data[last_space] != ord(" ")
    for _ in range(2):
        last_space -= data[last_space] & 0xC0 == 0x80
    is_boundary[last_space] = True

    apostrophes = np.flatnonzero(is_boundary & (data[: len(is_boundary)] == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[
                (data[matches + offset] == byte) & ~is_text_boundary[matches + offset]
            ]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True
    return is_boundary


def _classify_bytes(content: bytes, char_classes: np.ndarray) -> np.ndarray:
    """Map each byte to the class of the character it belongs to."""
    data = np.frombuffer(content, np.uint8)
    byte_classes = np.frombuffer(
        content.translate(char_classes[:256].tobytes()), np.uint8
    ).copy()
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    byte_classes[non_ascii] = np.repeat(
        char_classes[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return byte_classes
