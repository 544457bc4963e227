"""Reference English and Russian stemmers that follow the Snowball 2.2 specification step by step."""

import re

_EXCEPTION_STEMS = dict(
    pair.split(":")
    for pair in (
        "skis:ski skies:sky dying:die lying:lie tying:tie idly:idl gently:gentl ugly:ugli "
        "early:earli only:onli singly:singl sky:sky news:news howe:howe atlas:atlas "
        "cosmos:cosmos bias:bias andes:andes"
    ).split()
)
_INVARIANT_AFTER_PLURAL = (
    "inning outing canning herring earring proceed exceed succeed".split()
)
STEP_2_SUFFIXES = dict(
    pair.split(":")
    for pair in (
        "tional:tion enci:ence anci:ance abli:able entli:ent izer:ize ization:ize ational:ate "
        "ation:ate ator:ate alism:al aliti:al alli:al fulness:ful ousli:ous ousness:ous "
        "iveness:ive iviti:ive biliti:ble bli:ble ogi:og fulli:ful lessli:less li:"
    ).split()
)
STEP_3_SUFFIXES = dict(
    pair.split(":")
    for pair in (
        "tional:tion ational:ate alize:al icate:ic iciti:ic ical:ic ful: ness: ative:"
    ).split()
)
STEP_4_SUFFIXES = "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split()

RUSSIAN_VOWELS = "аеиоуыэюя"
# Snowball's Russian ending classes: unconditional endings, then those that must follow 'а' or 'я'.
RUSSIAN_ENDINGS = {
    "gerund": ("ив ивши ившись ыв ывши ывшись", "в вши вшись"),
    "adjective": (
        "ее ие ые ое ими ыми ей ий ый ой ем им ым ом его ого ему ому их ых ую юю ая яя ою ею",
    ),
    "participle": ("ивш ывш ующ", "ем нн вш ющ щ"),
    "reflexive": ("ся сь",),
    "verb": (
        "ила ыла ена ейте уйте ите или ыли ей уй ил ыл им ым ен ило ыло ено ят ует уют ит ыт ены "
        "ить ыть ишь ую ю",
        "ла на ете йте ли й л ем н ло но ет ют ны ть ешь нно",
    ),
    "noun": (
        "а ев ов ие ье е иями ями ами еи ии и ией ей ой ий й иям ям ием ем ам ом о у ах иях ях ы ь "
        "ию ью ю ия ья я",
    ),
    "superlative": ("ейш ейше",),
    "derivational": ("ост ость",),
}


def _find_longest_suffix(word: str, suffixes) -> str:
    return max(
        (suffix for suffix in suffixes if word.endswith(suffix)), key=len, default=""
    )


def _find_region_start(word: str, start: int, vowels: str) -> int:
    match = re.compile(f"[{vowels}][^{vowels}]").search(word, start)
    return match.end() if match else len(word)


def _ends_with_short_syllable(stem: str) -> bool:
    return bool(re.search("[^aeiouy][aeiouy][^aeiouywxY]$|^[aeiouy][^aeiouy]$", stem))


def _strip_plural_suffix(word: str) -> str:
    suffix = _find_longest_suffix(word, ["sses", "ied", "ies", "us", "ss", "s"])
    if suffix == "sses":
        return word[:-2]
    if suffix in ("ied", "ies"):
        return word[:-2] if len(word) > 4 else word[:-1]
    return word[:-1] if suffix == "s" and re.search("[aeiouy]", word[:-2]) else word


def _strip_verb_suffix(word: str, r1: int) -> str:
    suffix = _find_longest_suffix(word, ["eed", "eedly", "ed", "edly", "ing", "ingly"])
    stem = word.removesuffix(suffix)
    if suffix.startswith("eed"):
        return stem + "ee" if len(stem) >= r1 else word
    if not suffix or not re.search("[aeiouy]", stem):
        return word
    if stem.endswith(("at", "bl", "iz")):
        return stem + "e"
    if re.search(r"([bdfgmnprt])\1$", stem):
        return stem[:-1]
    return stem + "e" if len(stem) == r1 and _ends_with_short_syllable(stem) else stem


def english(word: str) -> str:
    """Return the Porter2 stem of an English word."""
    if word in _EXCEPTION_STEMS or len(word) < 3:
        return _EXCEPTION_STEMS.get(word, word)
    for i in range(len(word)):
        if word[i] == "y" and (i == 0 or word[i - 1] in "aeiouy"):
            word = f"{word[:i]}Y{word[i + 1 :]}"
    prefix = re.match("gener|commun|arsen", word)
    r1 = prefix.end() if prefix else _find_region_start(word, 0, "aeiouy")
    r2 = _find_region_start(word, r1, "aeiouy")

    word = _strip_plural_suffix(word)
    if word in _INVARIANT_AFTER_PLURAL:
        return word
    word = _strip_verb_suffix(word, r1)
    if len(word) > 2 and word[-1] in "yY" and word[-2] not in "aeiouy":
        word = word[:-1] + "i"
    preceding_letters = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}
    for replacements, region_start in (
        (STEP_2_SUFFIXES, r1),
        (STEP_3_SUFFIXES, r1),
        (dict.fromkeys(STEP_4_SUFFIXES, ""), r2),
    ):
        suffix = _find_longest_suffix(word, replacements)
        stem = word.removesuffix(suffix)
        if suffix and len(stem) >= (r2 if suffix == "ative" else region_start):
            if stem[-1] in preceding_letters.get(suffix, stem):
                word = stem + replacements[suffix]
    stem = word[:-1]
    if word[-1] == "e" and (
        len(stem) >= r2 or (len(stem) >= r1 and not _ends_with_short_syllable(stem))
    ):
        word = stem
    elif word.endswith("ll") and len(stem) >= r2:
        word = stem
    return word.lower()


def _strip_ending(text: str, endings: str, conditional_endings: str = "") -> str:
    ending = _find_longest_suffix(text, f"{endings} {conditional_endings}".split())
    stem = text.removesuffix(ending)
    return stem if ending in endings.split() or stem.endswith(("а", "я")) else text


def russian(word: str) -> str:
    """Return the Snowball stem of a Russian word."""
    word = word.replace("ё", "е")
    first_vowel = re.search(f"[{RUSSIAN_VOWELS}]", word)
    if not first_vowel:
        return word
    r2 = _find_region_start(
        word, _find_region_start(word, 0, RUSSIAN_VOWELS), RUSSIAN_VOWELS
    )
    prefix = word[: first_vowel.end()]
    rv = word[first_vowel.end() :]

    stripped = _strip_ending(rv, *RUSSIAN_ENDINGS["gerund"])
    if stripped == rv:
        rv = _strip_ending(rv, *RUSSIAN_ENDINGS["reflexive"])
        if (stripped := _strip_ending(rv, *RUSSIAN_ENDINGS["adjective"])) != rv:
            stripped = _strip_ending(stripped, *RUSSIAN_ENDINGS["participle"])
        elif (stripped := _strip_ending(rv, *RUSSIAN_ENDINGS["verb"])) == rv:
            stripped = _strip_ending(rv, *RUSSIAN_ENDINGS["noun"])
    rv = stripped.removesuffix("и")
    if len(prefix + _strip_ending(rv, *RUSSIAN_ENDINGS["derivational"])) >= r2:
        rv = _strip_ending(rv, *RUSSIAN_ENDINGS["derivational"])
    if rv.endswith("ь"):
        return prefix + rv[:-1]
    rv = _strip_ending(rv, *RUSSIAN_ENDINGS["superlative"])
    return prefix + (rv[:-1] if rv.endswith("нн") else rv)
