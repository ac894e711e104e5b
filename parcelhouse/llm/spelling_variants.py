"""Group spelling variants by finite-state composition.

The vocabulary is an acceptor: an automaton that reads exactly its words. Composing it with a transducer that makes one
edit, and that with the acceptor again, gives a machine that reads exactly the pairs of words that differ by one
inserted, deleted or replaced character. Its accepted pairs are enumerated from many initial states, each by itself:

* The edit lies in the first or in the last half of a word, so near words agree in the other half. What they agree in
  leads to one state of the acceptor, read forwards or backwards, and only what follows has to be composed.
* The words that leave one initial state reach a task together. If they are too many, the part with the edit is halved
  again until they are few or only one character is open, and then the alphabet bounds them.

In a task the acceptor is minimised: states that accept the same endings are one state, for all initial states at hand.
What two states have in common, or which near endings a state has, is therefore worked out once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, groupby
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.llm.tables import stored

#: Latin letters with the accented ones of Western European languages.
LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LENGTH, LEAST_COUNT = 5, 3
#: A form is this many times as frequent as its variants, or more.
RATIO = 2
#: Words of one initial state, and characters that follow it, beyond which it is split.
MOST_WORDS, MOST_OPEN = 2048, 64
#: States after which a task starts a new acceptor, which bounds its memory.
_MOST_STATES = 1 << 15

_PAIRS = "word string, n long, near string, near_n long"


class Acceptor:
    """A minimised acceptor with any number of initial states."""

    def __init__(self) -> None:
        self.states: dict[tuple, int] = {}
        self._arcs: list[dict[str, int]] = []
        self._ends: list[bool] = []
        self._shared: dict[tuple[int, int], list[str]] = {}
        self._near: dict[int, set[tuple[str, str]]] = {}

    def initial(self, words: list[str], at: int = 0) -> int:
        """The state from which exactly the endings of `words` from `at` on are accepted; they are sorted and distinct."""
        ends = len(words[0]) == at
        arcs = {letter: self.initial(list(own), at + 1) for letter, own in groupby(words[ends:], key=itemgetter(at))}
        key = (ends, *arcs.items())
        if key not in self.states:
            self.states[key] = len(self._arcs)
            self._arcs.append(arcs)
            self._ends.append(ends)
        return self.states[key]

    def shared(self, a: int, b: int) -> list[str]:
        """The endings that both states accept."""
        key = (a, b) if a < b else (b, a)
        if key not in self._shared:
            found = [""] if self._ends[a] and self._ends[b] else []
            others = self._arcs[b]
            for letter, state in self._arcs[a].items():
                if letter in others:
                    found += [letter + x for x in self.shared(state, others[letter])]
            self._shared[key] = found
        return self._shared[key]

    def near(self, state: int) -> set[tuple[str, str]]:
        """The pairs of accepted endings that are one edit apart, each pair once."""
        if state not in self._near:
            arcs = self._arcs[state].items()
            found = {(letter + x, letter + y) for letter, after in arcs for x, y in self.near(after)}
            found.update((c + x, d + x) for (c, after), (d, other) in combinations(arcs, 2) for x in self.shared(after, other))
            found.update((letter + x, x) for letter, after in arcs for x in self.shared(after, state))
            self._near[state] = found
        return self._near[state]


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words sorted by initial state to the pairs of near ones among those of one state."""
    acceptor, found = Acceptor(), []
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    for (length, head, tail), own in groupby(rows, key=itemgetter(0, 1, 2)):
        times = {word[len(head) : len(word) - len(tail)]: n for *_, word, n in own}
        shorter = length - len(head) - len(tail)
        for x, y in acceptor.near(acceptor.initial(sorted(times))):
            if len(x) == shorter or len(y) == shorter:  # two longer words meet at a state of their own length
                found.append((head + x + tail, times[x], head + y + tail, times[y]))
        if len(acceptor.states) > _MOST_STATES:
            acceptor = Acceptor()
        if len(found) > 20_000:
            yield _pairs(found)
            found = []
    if found:
        yield _pairs(found)


def _pairs(found: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found, strict=True)], [x.split()[0] for x in _PAIRS.split(", ")])


def _halved(rows: DataFrame) -> DataFrame:
    """Each word under two initial states: the first and the last half of what is open between `head` and `tail` is read, too."""
    middle = F.expr("length(head) + (length - length(head) - length(tail)) div 2").cast("int")
    first = F.struct(F.substring("word", F.lit(1), middle).alias("head"), F.col("tail"))
    last = F.struct(F.col("head"), F.right("word", F.col("length") - middle).alias("tail"))
    return rows.select("length", "word", "n", F.explode(F.array(first, last)).alias("state")).select("length", "state.head", "state.tail", "word", "n")


def _initial_states(vocabulary: DataFrame, most_words: int) -> DataFrame:
    """`length`, `head`, `tail`, `word`, `n`: the words that follow each initial state, if they are several.

    `length` is that of the shorter word of a pair, so every word takes part as a shorter and as a longer one.
    """
    lengths = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length")
    rows = _halved(vocabulary.select(lengths, F.lit("").alias("head"), F.lit("").alias("tail"), "word", "n"))
    done = []
    while True:
        several = rows.groupBy("length", "head", "tail").agg(F.count("*").alias("words")).where("words > 1")
        rows = stored(rows.join(several, ["length", "head", "tail"]))
        still_open = F.expr("length - length(head) - length(tail)")
        split = (F.col("words") > most_words) & (still_open > 1) | (still_open > MOST_OPEN)
        done.append(rows.where(~split).drop("words"))
        rows = rows.where(split)
        if rows.isEmpty():
            return reduce(DataFrame.union, done)
        rows = _halved(rows)


def near_words(vocabulary: DataFrame, most_words: int = MOST_WORDS) -> DataFrame:
    """`word`, `n`, `near`, `near_n`: all pairs of words of `vocabulary` (`word`, `n`) that are one edit apart, both ways round."""
    states = _initial_states(vocabulary, most_words).repartition("length", "head", "tail").sortWithinPartitions("length", "head", "tail")
    pairs = states.mapInArrow(_near_words, _PAIRS)
    return pairs.union(pairs.select("near", "near_n", "word", "n")).dropDuplicates(["word", "near"])


def _roots(forms: DataFrame) -> DataFrame:
    """`word` and `root`, the last form that its forms lead to, for rows of `word` and `form`. Each pass doubles the steps taken."""
    steps = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moves")))
    while not steps.where("moves").isEmpty():
        after = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moves")))
    return steps.select("word", "root")


def group_spelling_variants(vocabulary: DataFrame, ratio: float = RATIO, most_words: int = MOST_WORDS) -> DataFrame:
    """One row per row of `vocabulary` (`word` and how often it occurs, `n`): `word`, `form`, `root`, `n`, `n_near`, `form_n`.

    Two words are near if one inserted, deleted or replaced character turns one into the other. The form of a word is its
    most frequent near word (of equally frequent ones the first in character order) if that occurs at least `ratio` times
    as often, a number above 1; otherwise it is null. `root` follows the forms to the last one and is the word itself
    where there is none. Words are distinct and not null; their other columns are left out.
    """
    vocabulary = stored(vocabulary.select("word", F.col("n").cast("long").alias("n")))
    best = near_words(vocabulary, most_words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    frequent = -F.col("best.rank") >= F.lit(ratio) * F.col("n")
    found = vocabulary.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, -F.col("best.rank")).alias("form_n")
    )
    found = stored(found)
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def word_occurrences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", letters: str = LETTERS) -> DataFrame:
    """`id` and `word`: every run of letters in the texts, with A to Z in lower case. Null and empty texts have none."""
    runs = docs.select(docs[id_column].alias("id"), F.explode(F.regexp_extract_all(docs[text_column], F.lit(letters), F.lit(0))).alias("word"))
    return runs.select("id", F.translate("word", ascii_uppercase, ascii_lowercase).alias("word"))


def count_words(occurrences: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """`word` and `n`, how often it occurs, for words of enough characters that occur often enough."""
    return occurrences.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
