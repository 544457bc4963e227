"""The Snowball English (Porter2) stemmer, version 2.2, as a native expression.

The word is reversed, so that every rule is a pattern anchored at the start with its condition
on the rest of the word as a lookahead. Each rewrite uses the one before it exactly once, which
keeps the expression small. Words hold no apostrophes here, as those split words.
See M. F. Porter, "Snowball: A language for stemming algorithms", 2001.
"""

from collections import defaultdict
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    ltrim,
    overlay,
    regexp_replace,
    reverse,
    str_to_map,
    try_element_at,
    when,
)

# Words that the algorithm treats as exceptions.
IRREGULAR_STEMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
INVARIANT_WORDS = "sky news howe atlas cosmos bias andes"
INVARIANT_AFTER_PLURAL_STEP = (
    "inning outing canning herring earring proceed exceed succeed"
)

# Region R1 starts after these prefixes. A capital letter counts as a consonant, so writing
# their first vowel as one makes the general rule find that place.
REGION_PREFIXES = {"gener": "gEner", "commun": "cOmmun", "arsen": "Arsen"}

# Conditions on what precedes a suffix, read backwards.
_V, _C = "[aeiouy]", "[^aeiouy]"
_HAS_VOWEL = f"{_C}*+{_V}"
_IN_R1 = f"{_V}*+{_C}++{_V}"
_IN_R2 = f"{_V}*+{_C}++{_V}++{_C}++{_V}"
_SHORT_SYLLABLE = f"(?:[^aeiouywxY]{_V}{_C}|{_C}{_V}$)"
_SHORT_WORD = f"(?={_SHORT_SYLLABLE}){_C}{_V}{_C}*+$"


class SuffixRule(NamedTuple):
    """Rewrite any of `suffixes` as `replacement` where `condition` holds before it."""

    suffixes: str
    replacement: str
    condition: str = ""


def _verb_forms(stem_end: str = "") -> str:
    return " ".join(stem_end + suffix for suffix in ("ed", "edly", "ing", "ingly"))


# The algorithm's steps 1a, 1b, 1c, 2, 3, 4 and 5. Within a step only the longest suffix of a
# word is considered, and the first of its rules whose condition holds is applied.
STEPS = (
    (
        SuffixRule("sses", "ss"),
        SuffixRule("ied ies", "i", ".."),
        SuffixRule("ied ies", "ie"),
        SuffixRule("s", "", f"[^us]{_HAS_VOWEL}"),
    ),
    (
        SuffixRule(_verb_forms("at"), "ate"),
        SuffixRule(_verb_forms("bl"), "ble", _HAS_VOWEL),
        SuffixRule(_verb_forms("iz"), "ize"),
        SuffixRule(_verb_forms(), "e", _SHORT_WORD),
        *(
            SuffixRule(_verb_forms(letter * 2), letter, _HAS_VOWEL)
            for letter in "bdfgmnprt"
        ),
        SuffixRule(_verb_forms(), "", _HAS_VOWEL),
        SuffixRule("eed eedly", "ee", _IN_R1),
    ),
    (SuffixRule("y", "i", f"{_C}."),),
    (
        SuffixRule("tional", "tion", _IN_R1),
        SuffixRule("enci", "ence", _IN_R1),
        SuffixRule("anci", "ance", _IN_R1),
        SuffixRule("abli", "able", _IN_R1),
        SuffixRule("entli", "ent", _IN_R1),
        SuffixRule("izer ization", "ize", _IN_R1),
        SuffixRule("ational ation ator", "ate", _IN_R1),
        SuffixRule("alism aliti alli", "al", _IN_R1),
        SuffixRule("fulness", "ful", _IN_R1),
        SuffixRule("ousli ousness", "ous", _IN_R1),
        SuffixRule("iveness iviti", "ive", _IN_R1),
        SuffixRule("biliti bli", "ble", _IN_R1),
        SuffixRule("ogi", "og", f"(?=l){_IN_R1}"),
        SuffixRule("fulli", "ful", _IN_R1),
        SuffixRule("lessli", "less", _IN_R1),
        SuffixRule("li", "", f"(?=[cdeghkmnrt]){_IN_R1}"),
    ),
    (
        SuffixRule("tional", "tion", _IN_R1),
        SuffixRule("ational", "ate", _IN_R1),
        SuffixRule("alize", "al", _IN_R1),
        SuffixRule("icate iciti ical", "ic", _IN_R1),
        SuffixRule("ful ness", "", _IN_R1),
        SuffixRule("ative", "", _IN_R2),
    ),
    (
        SuffixRule(
            "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize",
            "",
            _IN_R2,
        ),
        SuffixRule("ion", "", f"(?=[st]){_IN_R2}"),
    ),
    (
        SuffixRule("e", "", f"(?:{_IN_R2}|(?!{_SHORT_SYLLABLE}){_IN_R1})"),
        SuffixRule("l", "", f"(?=l){_IN_R2}"),
    ),
)


def _apply_step(backwards: Column, rules: tuple[SuffixRule, ...]) -> Column:
    """Apply one step, with one rewrite for all the rules that add the same letters.

    A rewrite leaves a space in front, which hides the word from the step's other rewrites. The
    one that adds nothing comes last, as it holds the fallback rules.
    """
    suffixes = sorted({suffix for rule in rules for suffix in rule.suffixes.split()})
    patterns = defaultdict(list)
    for rule in rules:
        for suffix in rule.suffixes.split():
            kept = commonprefix([suffix, rule.replacement])
            longer = [
                other
                for other in suffixes
                if other != suffix and other.endswith(suffix)
            ]
            is_longest = "".join(
                f"(?!{other.removesuffix(suffix)[::-1]})" for other in longer
            )
            patterns[rule.replacement.removeprefix(kept)].append(
                f"{suffix.removeprefix(kept)[::-1]}(?={kept[::-1]}{is_longest}{rule.condition})"
            )
    for added, options in sorted(patterns.items(), reverse=True):
        last_letters = "".join(sorted({option[0] for option in options}))
        pattern = f"^(?=[{last_letters}])(?:{'|'.join(options)})"
        backwards = regexp_replace(backwards, pattern, " " + added[::-1])
    return ltrim(backwards)


def _build_exception_map() -> Column:
    stems = dict(IRREGULAR_STEMS)
    stems.update(
        {
            word: word
            for word in f"{INVARIANT_WORDS} {INVARIANT_AFTER_PLURAL_STEP}".split()
        }
    )
    stems.update({word + "s": word for word in INVARIANT_AFTER_PLURAL_STEP.split()})
    return str_to_map(lit(",".join(f"{word}:{stem}" for word, stem in stems.items())))


def stem_english(word: Column) -> Column:
    """The stem of a lower-case ASCII word."""
    marked = word
    for prefix, spelling in REGION_PREFIXES.items():
        respelled = overlay(word, lit(spelling), 1)
        marked = when(word.startswith(prefix), respelled).otherwise(marked)
    backwards = reverse(regexp_replace(marked, f"(^|{_V})y", "$1Y"))
    for rules in STEPS:
        backwards = _apply_step(backwards, rules)
    regular = lower(reverse(backwards))
    stem = coalesce(try_element_at(_build_exception_map(), word), regular)
    return when(length(word) > 2, stem).otherwise(word)
