"""Map a PDF font's character codes to Unicode text and glyph widths."""

import re
from collections.abc import Iterator

from ledgerloom.formats.pdf_latin import (
    STANDARD_ENCODING,
    glyph_to_unicode,
    get_standard_widths,
)
from ledgerloom.formats.pdf_objects import Document, Scanner

# Adobe glyph names number Russian letters from afii10017 (uppercase) and afii10065 (lowercase).
_RUSSIAN_ALPHABET = "АБВГДЕЁЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ"
_GLYPHS = {
    f"/afii{base + offset}": letter
    for base, alphabet in (
        (10017, _RUSSIAN_ALPHABET),
        (10065, _RUSSIAN_ALPHABET.lower()),
    )
    for offset, letter in enumerate(alphabet)
}
_CODECS = {"/WinAnsiEncoding": "cp1252", "/MacRomanEncoding": "mac_roman"}
_LIGATURES = {"ﬁ": "fi", "ﬂ": "fl"}
# The PDF spec's limit on the number of bytes a single character code can map to.
_MAX_CMAP_TARGET_LENGTH = 512


class Font:
    """Maps character codes to text and widths. Widths are in thousandths of the font size."""

    def __init__(self, document: Document, font: dict):
        self._code_bytes = 2 if document.get(font, "/Subtype") == "/Type0" else 1
        if self._code_bytes == 2:
            cid_font = document.get_all(font, "/DescendantFonts")[0]
            self._texts = {}
            self._widths = dict(_parse_width_ranges(document.get_all(cid_font, "/W")))
            self._usual_width = document.get(cid_font, "/DW", 1000)
        else:
            first_code = int(document.get(font, "/FirstChar", 0))
            self._texts = _build_byte_encoding(document, font)
            declared_widths = dict(
                enumerate(document.get_all(font, "/Widths"), first_code)
            )
            font_name = document.get(font, "/BaseFont", "")
            self._widths = declared_widths or get_standard_widths(
                font_name, self._texts
            )
            self._usual_width = 500
        if isinstance(unicode_map := document.get(font, "/ToUnicode"), dict):
            self._texts.update(_parse_unicode_cmap(document.data(unicode_map)))
        self.has_widths = self._code_bytes == 2 or bool(self._widths)

    def show(self, data: bytes) -> tuple[str, float]:
        """Decode a PDF string and return its text and its width at font size 1."""
        step = self._code_bytes
        codes = [int.from_bytes(data[i : i + step]) for i in range(0, len(data), step)]
        text = "".join(
            [self._texts.get(code, "\N{REPLACEMENT CHARACTER}") for code in codes]
        )
        return (
            text,
            sum([self._widths.get(code, self._usual_width) for code in codes]) / 1000,
        )


def _build_byte_encoding(document: Document, font: dict) -> dict[int, str]:
    if not isinstance(encoding := document.get(font, "/Encoding"), dict):
        encoding = {"/BaseEncoding": encoding}
    default_codec = (
        "cp1252" if document.get(font, "/Subtype") == "/TrueType" else "ascii"
    )
    codec = _CODECS.get(document.get(encoding, "/BaseEncoding"), default_codec)
    text_by_code, code = dict(enumerate(bytes(range(256)).decode(codec, "replace"))), 0
    for first_code, characters in STANDARD_ENCODING.items() if codec == "ascii" else ():
        text_by_code.update(enumerate(characters, first_code))
    for item in document.get_all(encoding, "/Differences"):
        if isinstance(item, float):
            code = int(item)
            continue
        if unicode_match := re.fullmatch(r"/uni([0-9A-CEF][0-9A-F]{3})", item):
            text_by_code[code] = chr(int(unicode_match[1], 16))
        elif glyph_text := _GLYPHS.get(item) or glyph_to_unicode(item[1:]):
            text_by_code[code] = glyph_text
        code += 1
    return {code: _LIGATURES.get(text, text) for code, text in text_by_code.items()}


def _parse_unicode_cmap(cmap: bytes) -> Iterator[tuple[int, str]]:
    for section_type, section in re.findall(
        rb"(?s)beginbf(char|range)(.*?)endbf", cmap
    ):
        items = list(Scanner([section]).values())
        step = 2 if section_type == b"char" else 3
        for i in range(0, len(items), step):
            *bounds, target = items[i : i + step]
            codes = range(
                int.from_bytes(bounds[0][-2:]), int.from_bytes(bounds[-1][-2:]) + 1
            )
            if not isinstance(target, list):
                if len(target) > _MAX_CMAP_TARGET_LENGTH:
                    raise ValueError("A font's Unicode map is damaged")
                base = int.from_bytes(target)
                target = [
                    (base + n).to_bytes(max(2, len(target))) for n in range(len(codes))
                ]
            yield from zip(
                codes, (text.decode("utf-16-be", "replace") for text in target)
            )


def _parse_width_ranges(items: list) -> Iterator[tuple[int, float]]:
    entries = iter(items)
    for first_code, widths_or_last_code in zip(entries, entries):
        if isinstance(widths_or_last_code, list):
            yield from enumerate(widths_or_last_code, int(first_code))
        else:
            codes = range(int(first_code), min(int(widths_or_last_code), 0xFFFF) + 1)
            yield from dict.fromkeys(codes, next(entries)).items()
