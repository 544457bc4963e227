"""Brute-force reference implementation of text analysis and search."""

import unicodedata
from collections import Counter, defaultdict
from functools import cache
from itertools import groupby

from tests.brute_force import snowball
from tests.builders import read_table_rows


def tokenize(text: str | None) -> list[str]:
    """Split text into lowercase alphanumeric tokens."""
    runs = groupby(
        (text or "").lower(), lambda char: unicodedata.category(char)[0] in "LN"
    )
    return ["".join(run) for is_word, run in runs if is_word]


def kind(word: str) -> str:
    """Classify a non-stop word as number, English or Russian to select its stemmer."""
    if any(unicodedata.category(char)[0] == "N" for char in word):
        return "number"
    return "english" if word.isascii() else "russian"


@cache
def lexeme(word: str) -> str:
    """Stem a word to its lexeme."""
    stemmers = {"number": str, "english": snowball.english, "russian": snowball.russian}
    return stemmers[kind(word)](word)


def _edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def find_nearest_word(word: str, doc_freq: dict[str, int]) -> str | None:
    """Return the closest word within two edits, breaking ties by highest document frequency.

    Words containing numbers are neither corrected nor suggested.
    """
    candidates = [
        (_edit_distance(word, candidate), -count, candidate)
        for candidate, count in doc_freq.items()
        if abs(len(word) - len(candidate)) <= 2 and len(set(word) ^ set(candidate)) <= 4
    ]
    eligible = [
        entry
        for entry in candidates
        if entry[0] <= 2 and kind(word + entry[2]) != "number"
    ]
    return min(eligible)[2] if eligible else None


class Corpus:
    """In-memory copy of the texts, saved searches and stop words in a data directory."""

    def __init__(self, data_dir: str):
        self.stop_words = {word for word, _ in read_table_rows(data_dir, "stop_words")}
        self.files = {
            row[0]: row[1:] for row in read_table_rows(data_dir, "file_texts")
        }
        self.searches = dict(read_table_rows(data_dir, "saved_searches"))
        self.requests = set(read_table_rows(data_dir, "search_log"))
        self.vectors = {
            file_id: self.vector(row[2]) for file_id, row in self.files.items()
        }

    def vector(self, text: str | None) -> dict[str, list[int]]:
        """Map each lexeme in the text to its token positions."""
        positions = defaultdict(list)
        for position, word in enumerate(tokenize(text), start=1):
            if word not in self.stop_words:
                positions[lexeme(word)].append(position)
        return dict(positions)

    def hits(self, text: str | None, vectors: dict | None = None) -> list:
        """Return the sorted keys of the vectors that contain every query term."""
        terms = self.vector(text).keys()
        candidates = self.vectors if vectors is None else vectors
        return sorted(
            key
            for key, vector in candidates.items()
            if terms and terms <= vector.keys()
        )

    def matches(self) -> list[tuple[int, int]]:
        """Return a (query ID, file ID) pair for every saved search match."""
        return [
            (query_id, hit)
            for query_id, text in self.searches.items()
            for hit in self.hits(text)
        ]

    def alerts(self) -> list[tuple]:
        """Return the first match for each saved search and path."""
        first_matches = {}
        for query_id, file_id in self.matches():
            path, file_type, _ = self.files[file_id]
            first_matches.setdefault(
                (query_id, path), (query_id, path, file_id, file_type)
            )
        return list(first_matches.values())

    def suggestions(self) -> list[tuple]:
        """Return the unknown word count, corrected text and hit count per misspelled request."""
        doc_freq = Counter(
            word for row in self.files.values() for word in set(tokenize(row[2]))
        )
        vocabulary = set().union(*self.vectors.values())
        rows = []
        correct_word = cache(lambda word: find_nearest_word(word, doc_freq))
        for request_id, _, text in self.requests:
            if unknown := {
                w
                for w in set(tokenize(text)) - self.stop_words
                if lexeme(w) not in vocabulary
            }:
                corrected = [
                    correct_word(word) if word in unknown else word
                    for word in tokenize(text)
                ]
                suggestion = " ".join(corrected) if all(corrected) else None
                rows.append(
                    (
                        request_id,
                        len(unknown),
                        suggestion,
                        suggestion and len(self.hits(suggestion)),
                    )
                )
        return rows

    def traffic(self) -> list[tuple]:
        """Return hourly counts of requests, requests with no terms, zero-hit requests and hits."""
        counts_by_hour = defaultdict(list)
        for _, timestamp, text in self.requests:
            has_terms = bool(self.vector(text))
            n_hits = len(self.hits(text))
            hour = timestamp.replace(minute=0, second=0, microsecond=0)
            counts_by_hour[hour].append(
                (1, not has_terms, has_terms and not n_hits, n_hits)
            )
        return [
            (hour, *map(sum, zip(*counts))) for hour, counts in counts_by_hour.items()
        ]


load_corpus = cache(Corpus)
