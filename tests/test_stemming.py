"""Test the Spark-native stemmers against the published Snowball algorithms."""

import random
from itertools import product

import pandas as pd
import pytest
from pyspark.sql.functions import col

from ledgerloom.functions.words import lexeme
from tests.brute_force import snowball, texts

KNOWN_STEMS = dict(
    pair.split(":")
    for pair in (
        "consignment:consign consistency:consist consolatory:consolatori conspiracy:conspiraci "
        "constable:constabl knackeries:knackeri knightly:knight knitting:knit knives:knive "
        "generously:generous communication:communic skies:sky dying:die news:news ties:tie "
        "cries:cri gas:gas gaps:gap hoping:hope hopping:hop agreed:agre feed:feed saying:say "
        "proceeds:proceed innings:inning relational:relat controlling:control by:by yearly:year "
        "вклады:вклад тарифов:тариф важнейшие:важн важностью:важност вагоне:вагон павшего:павш "
        "валялся:валя пальцами:пальц отчёты:отчет прочитавши:прочита длинный:длин он:он "
        "k42s:k42s cafés:cafés"
    ).split()
)


def _stem_words(spark, words) -> dict[str, str]:
    words_df = spark.createDataFrame(pd.DataFrame({"word": sorted(words)})).repartition(
        8
    )
    stems = words_df.select("word", lexeme(col("word")).alias("stem")).toArrow()
    return dict(zip(*stems.to_pydict().values()))


def _generate_english_words() -> set[str]:
    rng = random.Random(3)
    suffixes = [
        *snowball.STEP_2_SUFFIXES,
        *snowball.STEP_3_SUFFIXES,
        *snowball.STEP_4_SUFFIXES,
    ]
    suffixes += "s ss us sses ies ied eed eedly ed edly ing ingly y ly e l ll at bl iz tt".split()
    suffixes += [suffix[:-1] + "y" for suffix in suffixes if suffix.endswith("i")]
    roots = [
        "".join(letters) for n in range(5) for letters in product("aeytlw", repeat=n)
    ]
    roots += [
        "gener",
        "gene",
        "commun",
        "commu",
        "arsen",
        "arse",
        "ars",
        "",
        "b",
        "y",
    ] * 40
    return {
        rng.choice(roots) + "".join(rng.choices(suffixes, k=rng.randint(1, 3)))
        for _ in range(150_000)
    }


def _generate_russian_words() -> set[str]:
    rng = random.Random(4)
    suffix_groups = [
        group for groups in snowball.RUSSIAN_ENDINGS.values() for group in groups
    ]
    suffix_groups += ["а я и н нн ь"]
    roots = [
        "".join(letters) for n in range(5) for letters in product("аёянтz", repeat=n)
    ]
    return {
        rng.choice(roots[: rng.choice([7, len(roots)])])
        + "".join(
            rng.choice(group.split())
            for group in rng.choices(suffix_groups, k=rng.randint(1, 4))
        )
        for _ in range(100_000)
    }


def test_known_stems(spark):
    assert _stem_words(spark, KNOWN_STEMS) == KNOWN_STEMS


@pytest.mark.parametrize(
    "make_words", [_generate_english_words, _generate_russian_words]
)
def test_suffix_combinations_match_reference_stemmer(spark, make_words):
    stems = _stem_words(spark, make_words())
    mismatches = [
        (word, stem) for word, stem in stems.items() if stem != texts.lexeme(word)
    ]
    assert mismatches[:20] == []
