"""Test text vectors, the inverted index and all search types against a brute-force text scan."""

import math
import random
from collections import Counter, defaultdict

import pytest

from ledgerloom.operators.compounds import compound_postings
from ledgerloom.operators.spelling import find_nearest_words
from ledgerloom.operators.text_analysis import Analyzer
from ledgerloom.plans.index import open_index
from ledgerloom.queries import inputs, search
from ledgerloom.sources.tables import read_table
from tests.brute_force import texts
from tests.builders import write_tables
from tests.compare import assert_rows, collect_sorted_rows


@pytest.fixture
def corpus(data_dir) -> texts.Corpus:
    return texts.load_corpus(data_dir)


def _expected_vector_rows(corpus: texts.Corpus) -> list[tuple]:
    return [
        (file_id, lexeme, ",".join(map(str, positions)), len(positions))
        for file_id, vector in corpus.vectors.items()
        for lexeme, positions in vector.items()
    ]


def _n_files(corpus: texts.Corpus) -> Counter:
    return Counter(lexeme for vector in corpus.vectors.values() for lexeme in vector)


def _expected_matches(corpus: texts.Corpus) -> list[tuple]:
    return [
        (query, file_id, *corpus.files[file_id][:2])
        for query, file_id in corpus.matches()
    ]


def _expected_hit_counts(corpus: texts.Corpus) -> list[tuple]:
    return [
        (
            request,
            len(corpus.vector(text)),
            len(hits := corpus.hits(text)),
            min(hits, default=None),
        )
        for request, _, text in corpus.requests
    ]


def test_text_vectors(spark, data_dir, corpus):
    assert_rows(search.text_vectors(spark, data_dir), _expected_vector_rows(corpus))


def test_learned_dictionary_does_not_change_vectors(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(
        "ledgerloom.operators.text_analysis.DICTIONARY_FROM_BYTES", 10_000
    )
    assert_rows(
        search.text_vectors(spark, sample_dir),
        _expected_vector_rows(texts.load_corpus(sample_dir)),
    )


def test_stored_vocabulary_of_any_size_does_not_change_vectors(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("ledgerloom.operators.text_analysis.COMMON_WORDS", 3)
    files, stop_words = (
        read_table(spark, odd_dir, name) for name in ("file_texts", "stop_words")
    )
    with_dictionary = Analyzer(stop_words, search.stem_vocabulary(spark, odd_dir))
    assert collect_sorted_rows(with_dictionary.postings(files)) == collect_sorted_rows(
        Analyzer(stop_words).postings(files)
    )


def test_vocabulary(spark, data_dir, corpus):
    occurrences = defaultdict(list)
    for file_id, (_, _, content) in corpus.files.items():
        for word in texts.tokenize(content):
            occurrences[word].append(file_id)
    expected = []
    for word, file_ids in occurrences.items():
        is_stop = word in corpus.stop_words
        analysis = ("stop", None) if is_stop else (texts.kind(word), texts.lexeme(word))
        expected.append((word, *analysis, len(file_ids), len(set(file_ids))))
    assert_rows(search.stem_vocabulary(spark, data_dir), expected)


def test_rebuild_overwrites_previous_index(spark, data_dir, odd_dir, corpus, store):
    search.write_search_index(spark, odd_dir, store.root)
    n_files = _n_files(corpus)
    expected = [
        (lexeme, file_id, n_files[lexeme])
        for file_id, lexeme, *_ in _expected_vector_rows(corpus)
    ]
    assert_rows(search.inverted_index(spark, data_dir, store.root), expected)


def test_index_lookup_prunes_partitions(spark, odd_dir, capsys):
    snapshot = search.write_search_index(spark, odd_dir).snapshot()
    postings = open_index(snapshot, spark.sql("SELECT 'loan' AS lexeme")).postings
    postings.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "EqualTo(lexeme,loan)" in plan and "PartitionFilters: [isnotnull(bucket" in plan
    )
    assert_rows(postings.select("file_id"), [(7,), (12,), (13,)])


def test_query_terms(spark, data_dir, corpus):
    terms = {
        query: sorted(corpus.vector(text)) for query, text in corpus.searches.items()
    }
    expected = [
        (query, " & ".join(lexemes), len(lexemes)) for query, lexemes in terms.items()
    ]
    assert_rows(search.query_terms(spark, data_dir), expected)


def test_search(spark, data_dir, corpus):
    assert_rows(search.search_documents(spark, data_dir), _expected_matches(corpus))


@pytest.mark.usefixtures("as_if_huge")
def test_search_with_large_table_plan(spark, odd_dir):
    corpus = texts.load_corpus(odd_dir)
    assert_rows(search.search_documents(spark, odd_dir), _expected_matches(corpus))
    assert_rows(
        search.search_log_hit_counts(spark, odd_dir), _expected_hit_counts(corpus)
    )


def test_ranking(spark, data_dir, corpus):
    lengths = {
        key: sum(map(len, vector.values())) for key, vector in corpus.vectors.items()
    }
    n_files = _n_files(corpus)
    mean_length = sum(lengths.values()) / len(lengths)

    def bm25_score(term: str, file_id: int) -> float:
        idf = math.log(1 + (len(lengths) - n_files[term] + 0.5) / (n_files[term] + 0.5))
        tf = len(corpus.vectors[file_id][term])
        return (
            idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * lengths[file_id] / mean_length))
        )

    expected = []
    for query, text in corpus.searches.items():
        terms = corpus.vector(text)
        scores = {
            hit: sum(bm25_score(term, hit) for term in terms)
            for hit in corpus.hits(text)
        }
        top_hits = sorted(scores.items(), key=lambda hit: (-round(hit[1], 6), hit[0]))[
            :10
        ]
        for rank, (file_id, score) in enumerate(top_hits, start=1):
            expected.append((query, file_id, rank, score, corpus.files[file_id][0]))
    assert_rows(search.search_ranked(spark, data_dir), expected)


def test_phrases(spark, data_dir, corpus):
    expected = []
    for query, file_id in corpus.matches():
        phrase = corpus.vector(corpus.searches[query])
        first_pos = min(map(min, phrase.values()))
        term_by_pos = {
            pos: term
            for term, positions in corpus.vectors[file_id].items()
            for pos in positions
        }
        starts = [
            start
            for start in term_by_pos
            if all(
                term_by_pos.get(start + pos - first_pos) == t
                for t in phrase
                for pos in phrase[t]
            )
        ]
        if starts:
            expected.append((query, file_id, len(starts), min(starts)))
    assert_rows(search.search_phrases(spark, data_dir), expected)


def test_hit_counts(spark, data_dir, corpus):
    assert_rows(
        search.search_log_hit_counts(spark, data_dir), _expected_hit_counts(corpus)
    )


def test_unmatched_terms(spark, data_dir, corpus):
    indexed_terms = _n_files(corpus)
    searched_terms = defaultdict(list)
    for request, timestamp, text in corpus.requests:
        for word in set(texts.tokenize(text)) - corpus.stop_words:
            searched_terms[texts.lexeme(word)].append((request, word, timestamp))
    expected = []
    for lexeme in searched_terms.keys() - indexed_terms.keys():
        requests, words, timestamps = zip(*searched_terms[lexeme])
        expected.append((lexeme, len(set(requests)), min(words), max(timestamps)))
    assert_rows(search.unmatched_search_terms(spark, data_dir), expected)


def test_compounds_use_first_word_position_and_preserve_plain_vectors(
    spark, data_dir, corpus
):
    rows = search.text_vectors_compound_tokens(spark, data_dir).collect()
    word_rows = [
        (r.file_id, r.lexeme, r.positions, r.occurrences)
        for r in rows
        if r.kind == "word"
    ]
    assert sorted(word_rows) == sorted(_expected_vector_rows(corpus))
    assert (
        len({(row.file_id, row.kind, row.lexeme) for row in rows})
        == len(rows)
        > len(word_rows)
    )
    for row in rows:
        if row.kind in ("email", "decimal", "hyphenated", "path"):
            words = texts.tokenize(corpus.files[row.file_id][2].replace("ё", "е"))
            first_word = texts.tokenize(row.lexeme.replace("ё", "е"))[0]
            assert {words[int(pos) - 1] for pos in row.positions.split(",")} == {
                first_word
            }


def test_compound_token_kinds(spark, odd_dir):
    # The addresses are fictitious test data.
    text = (
        "Mail Ann.Lee@bank.example, see (https://bank.example/rates?y=2025). "
        "D:\\scans\\new.pdf, /srv/in; 12.5% бизнес-планы, bank.example. End.Начало"
    )
    files = spark.createDataFrame([(1, text)], "file_id bigint, content string")
    compounds = compound_postings(files, inputs.build_analyzer(spark, odd_dir)).filter(
        "kind != 'word'"
    )
    assert_rows(
        compounds.select("kind", "lexeme", "positions"),
        [
            ("email", "ann.lee@bank.example", [2]),
            ("url", "bank.example/rates?y=2025", [7]),
            ("host", "bank.example", [7, 23]),
            ("path", "d:\\scans\\new.pdf", [13]),
            ("path", "/srv/in", [17]),
            ("decimal", "12.5", [19]),
            ("hyphenated", texts.lexeme("бизнес-план"), [21]),
        ],
    )


def test_compounds_match_only_whole_tokens(spark, tmp_path):
    # The addresses are fictitious test data.
    letters = [
        "Write to <DESK@mail.example>, 12.5% due",
        "mail@desk.example or front.desk@mail.example, 12,5 and 12.5.1",
        "See (HTTP://docs.example/forms?id=7). Loans in /srv/scans/new.",
        "https://old.docs.example/forms?id=7 /srv/scans/new/2024 docs example",
        None,
    ]
    hits = {
        "desk@mail.example": [0],
        "12.5": [0],
        "docs.example": [2],
        "https://docs.example/forms?id=7": [2],
        "/srv/scans/new": [2],
        "the loan": [2],
        "desk mail": [0, 1],
        "http": [],
        "the": [],
    }
    input_dir = write_tables(
        tmp_path,
        letter_texts=[
            (file_id, f"{file_id}.txt", "txt", text)
            for file_id, text in enumerate(letters)
        ],
        saved_searches=enumerate([*hits, "12.5", None]),
        stop_words=[("the", "en")],
    )
    expected = [
        (text, file_id, f"{file_id}.txt", "txt")
        for text in hits
        for file_id in hits[text]
    ]
    assert_rows(search.search_addresses_and_paths(spark, input_dir), expected)


def test_appending_words_to_file_preserves_matches(spark, tmp_path):
    # Fictitious addresses; several produce the same lexeme under different token kinds.
    tokens = (
        "http://10.0.0.1/x 10.0.0.1 back-desk http://back-desk/help a.example a.example/b "
        "ftp://a.example ftp://srv/in srv/in desk@a.example http://desk@a.example 1.5 see"
    ).split()
    rng = random.Random(0)
    prefixes = ["see http://10.0.0.1/x", "ask back-desk"]
    prefixes += [" ".join(rng.sample(tokens, 2)) for _ in range(100)]
    suffixes = ["on server 10.0.0.1", "at http://back-desk/help"]
    suffixes += [" ".join(rng.sample(tokens, 4)) for _ in range(100)]
    letters = [
        text for pair in zip(prefixes, suffixes) for text in (pair[0], " ".join(pair))
    ]
    input_dir = write_tables(
        tmp_path,
        letter_texts=[
            (file_id, "a.txt", "txt", text) for file_id, text in enumerate(letters)
        ],
        saved_searches=enumerate(tokens),
        stop_words=[],
    )
    matches = {
        row[:2] for row in search.search_addresses_and_paths(spark, input_dir).collect()
    }
    assert {(text, file_id | 1) for text, file_id in matches} <= matches
    for file_id, text in enumerate(letters):
        assert {
            (token, file_id) for token in tokens if token in text.split()
        } <= matches


def test_suggested_corrections(spark, data_dir, corpus):
    assert_rows(
        search.suggest_search_corrections(spark, data_dir), corpus.suggestions()
    )


@pytest.mark.usefixtures("as_if_huge")
def test_finds_nearest_word_for_edits_at_any_position(spark):
    rng = random.Random(1)
    n_files = {"".join(rng.choices("abя𐐨", k=n % 14 + 1)): n % 3 for n in range(150)}
    n_files |= {"q" * 50_000: 1, "r2d2": 9}
    query_words = {"q" * 49_998, "r2d3", "rd"}
    for word in rng.choices(list(n_files)[:-2], k=400):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(word) + 1)
            word = (
                word[:pos] + rng.choice(["", "a", "z"]) + word[pos + rng.randrange(2) :]
            )
        query_words.add(word)
    short_words = {word: count for word, count in n_files.items() if len(word) < 99}
    expected = {
        word: texts.find_nearest_word(word, short_words) for word in query_words
    } | {"q" * 49_998: "q" * 50_000}
    actual = find_nearest_words(
        spark.createDataFrame([(word,) for word in query_words], ["word"]),
        spark.createDataFrame(list(n_files.items()), ["word", "n_files"]),
    )
    assert_rows(actual, [pair for pair in expected.items() if pair[1]])
