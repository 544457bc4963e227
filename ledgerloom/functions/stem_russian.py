"""The Snowball Russian stemmer (version 2.2) as a native expression.

The algorithm only ever removes endings, so on the reversed word it is one anchored pattern:
alternatives in order of priority, with each condition on the rest of the word as a lookahead.
See M. F. Porter, "Snowball: A language for stemming algorithms", 2001.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace, reverse

# The algorithm's classes of endings. Those named AFTER_A count only after 'а' or 'я'.
GERUND_AFTER_A = "в вши вшись"
GERUND = "ив ивши ившись ыв ывши ывшись"
ADJECTIVE = "ее ие ые ое ими ыми ей ий ый ой ем им ым ом его ого ему ому их ых ую юю ая яя ою ею"
PARTICIPLE_AFTER_A = "ем нн вш ющ щ"
PARTICIPLE = "ивш ывш ующ"
REFLEXIVE = "ся сь"
VERB_AFTER_A = "ла на ете йте ли й л ем н ло но ет ют ны ть ешь нно"
VERB = (
    "ила ыла ена ейте уйте ите или ыли ей уй ил ыл им ым ен ило ыло ено ят ует уют ит ыт ены "
    "ить ыть ишь ую ю"
)
NOUN = (
    "а ев ов ие ье е иями ями ами еи ии и ией ей ой ий й иям ям ием ем ам ом о у ах иях ях ы ь "
    "ию ью ю ия ья я"
)
SUPERLATIVE = "ейш ейше"
DERIVATIONAL = "ост ость"
VOWELS = "аеиоуыэюя"

# What must precede an ending, read backwards, for it to lie in the region RV or R2.
_IN_RV = f"[^{VOWELS}]*+[{VOWELS}]"
_IN_R2 = f"[{VOWELS}]*+[^{VOWELS}]++[{VOWELS}]++[^{VOWELS}]++[{VOWELS}]"


def _build_suffix_pattern(endings: str, after_a: str = "", region: str = _IN_RV) -> str:
    """A pattern for the longest of these endings that lies in `region` of a reversed word."""
    conditions = dict.fromkeys(endings.split(), "")
    conditions.update(dict.fromkeys(after_a.split(), f"(?=[ая]{_IN_RV})"))
    longest_first = sorted(conditions, key=len, reverse=True)
    options = "|".join(ending[::-1] + conditions[ending] for ending in longest_first)
    return f"(?:(?:{options})(?={region}))"


def _build_removable_suffix_pattern() -> str:
    adjectival = f"{_build_suffix_pattern(ADJECTIVE)}{_build_suffix_pattern(PARTICIPLE, PARTICIPLE_AFTER_A)}?"
    inflection = (
        f"{_build_suffix_pattern(GERUND, GERUND_AFTER_A)}"
        f"|{_build_suffix_pattern(REFLEXIVE)}?(?:{adjectival}|{_build_suffix_pattern(VERB, VERB_AFTER_A)}|{_build_suffix_pattern(NOUN)})?"
    )
    doubled_n = f"(?:н(?=н{_IN_RV}))"
    tidy_up = f"{_build_suffix_pattern(SUPERLATIVE)}{doubled_n}?|{doubled_n}|{_build_suffix_pattern('ь')}"
    derivation = _build_suffix_pattern(DERIVATIONAL, region=_IN_R2)
    return f"^(?:{inflection}){_build_suffix_pattern('и')}?{derivation}?(?:{tidy_up})?"


def stem_russian(word: Column) -> Column:
    """The stem of a lower-case word, with 'ё' read as 'е'."""
    backwards = reverse(replace(word, lit("ё"), lit("е")))
    return reverse(regexp_replace(backwards, _build_removable_suffix_pattern(), ""))
