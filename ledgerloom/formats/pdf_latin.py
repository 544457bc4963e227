"""Built-in encoding, glyph names and widths for the standard Latin fonts, which PDFs may omit."""

import re
import unicodedata

# Differences between StandardEncoding and ASCII: starting code -> consecutive characters.
STANDARD_ENCODING = {
    0o047: "’",
    0o140: "‘",
    0o241: "¡¢£⁄¥ƒ§¤'“«‹›ﬁﬂ",
    0o261: "–†‡·",
    0o266: "¶•‚„”»…‰",
    0o277: "¿",
    0o301: "`´ˆ˜¯˘˙¨",
    0o312: "˚¸",
    0o315: "˝˛ˇ—",
    0o341: "Æ",
    0o343: "ª",
    0o350: "ŁØŒº",
    0o361: "æ",
    0o365: "ı",
    0o370: "łøœß",
}

# Latin glyph names that can't be derived from a Unicode name, each prefixed with its character.
_GLYPH_NAMES = (
    "!exclam \"quotedbl #numbersign 'quotesingle (parenleft )parenright -hyphen .period /slash "
    "<less =equal >greater ?question @at [bracketleft \\backslash ]bracketright ^asciicircum "
    "_underscore `grave {braceleft |bar }braceright ~asciitilde ¡exclamdown £sterling ¦brokenbar "
    "¨dieresis ªordfeminine «guillemotleft ¬logicalnot ±plusminus ²twosuperior ³threesuperior "
    "´acute µmu ¶paragraph ·periodcentered ¹onesuperior ºordmasculine »guillemotright ¼onequarter "
    "½onehalf ¾threequarters ¿questiondown ÆAE ÐEth ×multiply ÞThorn ßgermandbls æae ðeth ÷divide "
    "þthorn ıdotlessi ŒOE œoe ƒflorin ˆcircumflex ˙dotaccent ˚ring ˜tilde ˝hungarumlaut –endash "
    "—emdash ‘quoteleft ’quoteright ‚quotesinglbase “quotedblleft ”quotedblright „quotedblbase "
    "‡daggerdbl …ellipsis ‰perthousand ‹guilsinglleft ›guilsinglright ⁄fraction ™trademark"
)
_GLYPHS = {entry[1:]: entry[0] for entry in _GLYPH_NAMES.split()}
# Accents whose glyph names differ from their Unicode names.
_ACCENTS = {"dieresis": "diaeresis", "ring": "ring above", "slash": "stroke"}

# The widths of the characters from ' ' to '~', in thousandths of the font size. They were written
# from memory of Adobe's font metrics, and have not been verified against those files.
_HELVETICA_WIDTHS = (
    "278 278 355 556 556 889 667 191 333 333 389 584 278 333 278 278 "
    "556 556 556 556 556 556 556 556 556 556 278 278 584 584 584 556 "
    "1015 667 667 722 722 667 611 778 722 278 500 667 556 833 722 778 "
    "667 778 722 667 611 722 667 944 667 667 611 278 278 278 469 556 "
    "333 556 556 500 556 556 278 556 556 222 222 500 222 833 556 556 "
    "556 556 333 500 278 556 500 722 500 500 500 334 260 334 584"
)
_TIMES_WIDTHS = (
    "250 333 408 500 500 833 778 180 333 333 500 564 250 333 250 278 "
    "500 500 500 500 500 500 500 500 500 500 278 278 564 564 564 444 "
    "921 722 667 667 722 611 556 722 722 333 389 722 611 889 722 722 "
    "556 722 667 556 611 722 722 944 722 722 611 333 278 333 469 500 "
    "333 444 500 444 500 444 333 500 500 278 278 500 278 778 500 500 "
    "500 500 333 389 278 500 500 722 500 500 444 480 200 480 541"
)
_HELVETICA_BOLD_WIDTHS = (
    "278 333 474 556 556 889 722 238 333 333 389 584 278 333 278 278 "
    "556 556 556 556 556 556 556 556 556 556 333 333 584 584 584 611 "
    "975 722 722 722 722 667 611 778 722 278 556 722 611 833 722 778 "
    "667 778 722 667 611 722 667 944 667 667 611 333 278 333 584 556 "
    "333 556 611 556 611 556 333 611 611 278 278 556 278 889 611 611 "
    "611 611 389 556 333 611 556 778 556 556 500 389 280 389 584"
)
_TIMES_BOLD_WIDTHS = (
    "250 333 555 500 500 1000 833 278 333 333 500 570 250 333 250 278 "
    "500 500 500 500 500 500 500 500 500 500 333 333 570 570 570 500 "
    "930 722 667 722 722 667 611 778 778 389 500 778 667 944 722 778 "
    "611 778 722 556 667 722 722 1000 722 722 667 333 278 333 581 500 "
    "333 500 556 444 556 444 333 500 556 278 333 556 278 833 556 500 "
    "556 556 444 389 333 556 500 722 500 500 444 394 220 394 520"
)
_TIMES_ITALIC_WIDTHS = (
    "250 333 420 500 500 833 778 214 333 333 500 675 250 333 250 278 "
    "500 500 500 500 500 500 500 500 500 500 333 333 675 675 675 500 "
    "920 611 611 667 722 611 611 722 722 333 444 667 556 833 667 722 "
    "611 722 611 500 556 722 611 833 611 556 556 389 278 389 422 500 "
    "333 500 500 444 500 444 278 500 500 278 278 444 278 722 500 500 "
    "500 500 389 389 278 500 444 667 444 444 389 400 275 400 541"
)
_TIMES_BOLD_ITALIC_WIDTHS = (
    "250 389 555 500 500 833 778 278 333 333 500 570 250 333 250 278 "
    "500 500 500 500 500 500 500 500 500 500 333 333 570 570 570 500 "
    "832 667 667 667 722 667 667 722 778 389 500 667 611 889 722 722 "
    "611 722 667 556 611 722 667 889 667 611 611 333 278 333 570 500 "
    "333 500 500 444 500 444 333 500 556 278 278 500 278 778 556 500 "
    "500 500 389 389 278 556 444 667 500 444 389 348 220 348 570"
)
_WIDTHS_BY_FONT = {
    "/Helvetica": _HELVETICA_WIDTHS,
    "/Helvetica-Oblique": _HELVETICA_WIDTHS,
    "/Helvetica-Bold": _HELVETICA_BOLD_WIDTHS,
    "/Helvetica-BoldOblique": _HELVETICA_BOLD_WIDTHS,
    "/Times-Roman": _TIMES_WIDTHS,
    "/Times-Bold": _TIMES_BOLD_WIDTHS,
    "/Times-Italic": _TIMES_ITALIC_WIDTHS,
    "/Times-BoldItalic": _TIMES_BOLD_ITALIC_WIDTHS,
}


def glyph_to_unicode(name: str) -> str | None:
    """Return the character for a Latin glyph name such as 'eacute', 'one' or 'percent'."""
    if name in _GLYPHS or re.fullmatch("[A-Za-z]|ff?[il]?", name):
        return _GLYPHS.get(name, name)
    case = "capital" if name[:1].isupper() else "small"
    accent = _ACCENTS.get(name[1:], name[1:])
    accented_name = f"latin {case} letter {name[:1]} with {accent}"
    for unicode_name in (accented_name, f"digit {name}", f"{name} sign", name):
        try:
            return unicodedata.lookup(unicode_name)
        except KeyError:
            continue
    return None


def get_standard_widths(
    font_name: str, text_by_code: dict[int, str]
) -> dict[int, float]:
    """Return a standard font's known widths by character code. Accents add no width."""
    raw_widths = (
        "600 " * 95
        if font_name.startswith("/Courier")
        else _WIDTHS_BY_FONT.get(font_name, "")
    )
    width_by_char = {
        chr(code): float(width)
        for code, width in enumerate(raw_widths.split(), ord(" "))
    }
    decomposed = {
        code: unicodedata.normalize("NFD", text) for code, text in text_by_code.items()
    }
    return {
        code: sum(width_by_char.get(char, 0) for char in text)
        for code, text in decomposed.items()
        if text[:1] in width_by_char
    }
