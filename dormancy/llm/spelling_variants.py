"""Group the spelling variants of a corpus's words with an index of variable-length grams.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  Comparing all words with each other is out of the question,
so each word is looked up in an index of short pieces, its grams:

1. grams that occur in many words go into a dictionary of bounded size;
2. a word has one gram at each place: two characters, drawn out to at most
   four as long as the dictionary calls what there is so far frequent;
3. one edit changes only the grams that cover it.  If at most k grams of a word
   cover one character, any k + 1 of its grams hold one that a near word has
   too, so only its k + 1 rarest are looked up;
4. the edit is before or after the shared gram, so near words are also equal up
   to the gram's end, or from its start on.  Lists of the index are kept for
   each such piece, which keeps them short, and their words are compared.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dormancy.sources.workspace import stored

MIN_LETTERS = 5
MIN_COUNT = 3
SHORTEST_GRAM, LONGEST_GRAM = 2, 4
#: The dictionary holds at most this many grams of each length.
DICTIONARY_GRAMS = 1 << 14
#: Words of a list that one task compares; longer lists are split first.
LIST_WORDS = 4096

#: Stand before and after a word, so that its first and last letters have grams enough.
START, END = "\x02", "\x03"

_PRIME, _BASE = (1 << 61) - 1, 1_000_003


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """Grams of two to four characters that many words have, with their numbers.

    The threshold is a share of all grams, so the result has a fixed largest
    size however many words there are.
    """
    padded = F.concat(F.lit(START), "word", F.lit(END))
    places = words.select(padded.alias("word"), F.explode(F.sequence(F.lit(1), F.length("word") + 1)).alias("at"))
    sizes = F.array(*map(F.lit, range(SHORTEST_GRAM, LONGEST_GRAM + 1)))
    sized = places.select("word", "at", F.explode(sizes).alias("size")).where("at + size - 1 <= length(word)")
    grams = sized.select(F.substr("word", "at", "size").alias("gram"))
    total = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    counts = grams.groupBy("gram").count().where(F.col("count") > total // DICTIONARY_GRAMS)
    return {row["gram"]: row["count"] for row in counts.collect()}


def variable_grams(padded: str, frequent: dict[str, int]) -> list[tuple[int, int]]:
    """Start and end of the gram at each place of a word."""
    grams = []
    for start in range(len(padded) - SHORTEST_GRAM + 1):
        end = start + SHORTEST_GRAM
        while end < min(len(padded), start + LONGEST_GRAM) and padded[start:end] in frequent:
            end += 1
        grams.append((start, end))
    return grams


def most_affected(grams: list[tuple[int, int]]) -> int:
    """How many grams one edit can change: the most that cover one letter."""
    ends = [end for _, end in grams]
    letters = range(1, len(grams))
    return max(sum(end > at for end in ends[max(0, at - LONGEST_GRAM + 1) : at + 1]) for at in letters)


def index_keys(word: str, frequent: dict[str, int]) -> set[str]:
    """The lists of the index that a word is in."""
    padded = START + word + END
    grams = variable_grams(padded, frequent)
    ranked = sorted((frequent.get(padded[a:b], 0), padded[a:b], a, b) for a, b in grams)
    last = ranked[most_affected(grams)][:2]
    looked_up = [(a, b) for *gram, a, b in ranked if tuple(gram) <= last]
    return {padded[:b] for _, b in looked_up} | {padded[a:] for a, _ in looked_up}


def hashes_with_one_left_out(word: str) -> set[int]:
    """Hashes of a word as it is, and without each of its characters in turn."""
    before = [0]
    for c in word:
        before.append((before[-1] * _BASE + ord(c)) % _PRIME)
    out, after, weight = {before[-1]}, 0, 1
    for at in range(len(word) - 1, -1, -1):
        out.add((before[at] * weight + after) % _PRIME)
        after = (after + ord(word[at]) * weight) % _PRIME
        weight = weight * _BASE % _PRIME
    return out


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced character turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def near_in_list(key: str, words: list[str]) -> Iterator[tuple[int, int]]:
    """Places of every two near words of a list.

    All words have the key in common, so only what is left of them counts.  In
    longer lists only those are compared that agree without one character.
    """
    shared = len(key) - 1
    parts = [word[shared:] if key[0] == START else word[: len(word) - shared] for word in words]
    pairs = combinations(range(len(words)), 2)
    if len(words) > 8:
        rests = defaultdict(list)
        for i, part in enumerate(parts):
            for rest in hashes_with_one_left_out(part):
                rests[rest].append(i)
        pairs = {pair for same in rests.values() if len(same) > 1 for pair in combinations(same, 2)}
    return ((i, j) for i, j in pairs if one_edit_apart(parts[i], parts[j]))


def _index_entries(words: DataFrame, frequent: dict[str, int]) -> DataFrame:
    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [sorted(index_keys(word, frequent)) for word in batch["word"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.list_(pa.string())), batch["word"], batch["n"]], names=["keys", "word", "n"])

    entries = words.select("word", "n").mapInArrow(enter, "keys array<string>, word string, n long")
    return entries.select(F.explode("keys").alias("key"), F.lit(0).cast("long").alias("part"), "word", "n")


def _split_lists(entries: DataFrame) -> DataFrame:
    """Part a list by what is left of its words without one character.

    Near words have such a rest in common, and only few words can share one.
    """

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [list(hashes_with_one_left_out(word)) for word in batch["word"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(parts, pa.list_(pa.int64())), batch["word"], batch["n"]], names=["key", "parts", "word", "n"])

    split = entries.select("key", "word", "n").mapInArrow(part, "key string, parts array<long>, word string, n long")
    return split.select("key", F.explode("parts").alias("part"), "word", "n")


def _compare_lists(entries: DataFrame) -> DataFrame:
    """(word, near, near_n) for each two near words of a list, both ways round."""
    lists = entries.groupBy("key", "part").agg(F.collect_list(F.struct("word", "n")).alias("words")).where(F.size("words") > 1)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for key, words in zip(batch["key"].to_pylist(), batch["words"].to_pylist(), strict=True):
                for i, j in near_in_list(key, [word["word"] for word in words]):
                    for a, b in ((words[i], words[j]), (words[j], words[i])):
                        links.append((a["word"], b["word"], b["n"]))
            columns = zip(*links, strict=True) if links else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)],
                names=["word", "near", "near_n"],
            )

    return lists.select("key", "words").mapInArrow(compare, "word string, near string, near_n long")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for every two near words, from a table (word, n)."""
    entries = stored(_index_entries(words, frequent_grams(words)), "gram_index")
    sizes = entries.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    sized = entries.join(sizes, "key")
    short = sized.where(F.col("size") <= LIST_WORDS).select(entries.columns)
    long = sized.where(F.col("size") > LIST_WORDS).select(entries.columns)
    return _compare_lists(short.unionByName(_split_lists(long))).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow (word, form) to the last form: (word, root).

    Each round doubles the steps taken.  Forms are at least twice as frequent
    as their words, so there are few.
    """
    pointers = stored(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        above = pointers.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumped = pointers.join(above, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        )
        jumped = stored(jumped, "spelling_roots")
        pointers = jumped.drop("moved")
        if not jumped.agg(F.max("moved")).first()[0]:
            return pointers


def spelling_variants(occurrences: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Lead each word of a corpus to the spelling that it is probably a variant of.

    ``occurrences`` has a row with a ``word`` for each time that it stands in
    the corpus; other columns are ignored.  Returns (word, form, root, n, n_near,
    form_n), one row for each word of at least ``min_letters`` (five or more) and
    ``min_count`` occurrences.  ``n_near`` counts its near words.  ``form`` is the
    most frequent of them (of equals the first in code-point order), if it occurs
    at least twice as often as the word, and ``root`` the end of following forms.
    Null words are left out, and a table without words gives an empty result.
    """
    if min_letters < LONGEST_GRAM + 1:
        raise ValueError(f"words need at least {LONGEST_GRAM + 1} letters for one edit to leave a gram whole")
    words = occurrences.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    words = stored(words.where(F.col("n") >= min_count), "corpus_words")
    first = F.min(F.struct((-F.col("near_n")).alias("least"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), first.alias("first"))
    is_form = -F.col("first.least") >= 2 * F.col("n")
    linked = words.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("first.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("first.least")).alias("form_n"),
    )
    linked = stored(linked, "spelling_forms")
    roots = _roots(linked.where("form is not null"))
    return linked.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
