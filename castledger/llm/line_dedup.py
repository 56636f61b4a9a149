"""Deleting repeated runs of lines, found by winnowing (Schleimer et al., 2003). Only built-in functions are used.

A *run* is consecutive non-blank lines that number ``min_lines`` or hold ``min_words`` words. A *window* is a run
that can't be shortened. Each window's least line hash is a fingerprint, so all occurrences of a run are certain to
share one. Positions with a shared fingerprint are extended in both directions to the runs around them, and every
run but its first occurrence is deleted. Runs overlap, so a longer repetition is deleted from end to end.

Occurrences are compared by grouping on a run's hash, never pair by pair, so a run may repeat any number of times.
Every table here grows with the corpus, so none is broadcast and the plan is the same at every size. The texts are
shuffled once, to meet their deletions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castledger.llm.documents import nest_documents, document_key, unnest_documents
from castledger.operators.joins import join_salted
from castledger.operators.rows import with_pushdown_barrier
from castledger.operators.stages import frees_stages, materialize

_INLINE_WHITESPACE = " \t\x0b\x0c\r"


@dataclass(frozen=True)
class _LineContext:
    """Expressions on a line whose row holds ``near``: the lines from ``reach`` before it to ``reach`` after it.

    A stretch is given by the places of its first and last line, counted from that line.
    """

    min_lines: int
    min_words: int

    @property
    def reach(self) -> int:
        return self.min_lines - 1

    @property
    def stretches(self) -> list[tuple[int, int]]:
        """All stretches of at most ``min_lines`` that hold the line."""
        return [
            (first, last)
            for first in range(-self.reach, 1)
            for last in range(first + self.min_lines)
        ]

    def lines(self, first: int, last: int) -> list[Column]:
        return [F.col("near")[self.reach + place] for place in range(first, last + 1)]

    def is_run(self, first: int, last: int) -> Column:
        """Whether the stretch is long enough. Lines beyond the document are null, and so is then their sum."""
        words = reduce(
            add, [line["words"] for line in self.lines(first, last)], F.lit(0)
        )
        return F.coalesce(
            words >= (0 if last - first == self.reach else self.min_words), F.lit(False)
        )

    def is_fingerprint(self) -> Column:
        """Whether the line's hash is the least of some window."""

        def least_of_window(first: int, last: int) -> Column:
            is_window = (
                self.is_run(first, last)
                & ~self.is_run(first + 1, last)
                & ~self.is_run(first, last - 1)
            )
            least = F.array_min(
                F.array(*[line["hash"] for line in self.lines(first, last)])
            )
            return is_window & (least == F.col("fingerprint"))

        return reduce(or_, [least_of_window(*stretch) for stretch in self.stretches])

    def extensions(self) -> Column:
        """The runs that the line extends to: their ``run`` hash, and their ``first`` and ``last`` line number."""

        def extension(first: int, last: int) -> Column:
            lines = self.lines(first, last)
            run = F.xxhash64(*[line["hash"] for line in lines]).alias("run")
            found = F.struct(
                run,
                lines[0]["number"].alias("first"),
                lines[-1]["number"].alias("last"),
            )
            return F.when(self.is_run(first, last), found)

        return F.array(*[extension(*stretch) for stretch in self.stretches])


def deduplicate_lines(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """For each row: ``doc_id``, the ``text`` that is left, ``n_removed``, and the ``removed_lines`` counted from 0.

    Lines end at line feeds, and are compared without outer white space by 64-bit hashes. Words are what spaces
    separate. Blank lines don't interrupt a run, and go only from within one. The first occurrence is in the least
    id, null ids last, and then earliest in its text; texts that share an id are ordered by their hash. Rows equal
    in id and text are one document and get the same result. A null text stays null, other columns are ignored,
    and no rows give no rows.
    """
    return _with_deduplicated_text(
        docs.select("doc_id", "text"), min_lines, min_words
    ).select(
        "key.doc_id",
        "text",
        F.size("removed_lines").cast("bigint").alias("n_removed"),
        "removed_lines",
    )


def drop_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """The documents with all their columns, and with the ``text`` that ``without_repeated_runs`` leaves.

    A document that loses all but white space is dropped. One that was null or blank before stays.
    """
    rows = _with_deduplicated_text(docs, min_lines, min_words)
    kept = rows.filter(
        (F.size("removed_lines") == 0)
        | (F.btrim("text", F.lit(_INLINE_WHITESPACE + "\n")) != "")
    )
    return unnest_documents(
        kept.withColumn("document", F.col("document").withField("text", F.col("text")))
    )


@frees_stages
def _with_deduplicated_text(
    docs: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    """The boxed documents with their new ``text`` and ``removed_lines``."""
    if min_lines < 2 or min_words < 1:
        raise ValueError(
            "min_lines must be at least 2 and min_words at least 1; the latter makes every line a run"
        )
    surroundings = _LineContext(min_lines, min_words)
    deletions = materialize(
        _later_lines(materialize(_winnow_lines(docs, surroundings)), surroundings)
    )
    rows = nest_documents(docs).join(deletions.hint("merge"), "key", "left")
    touched = F.col("removed_lines").isNotNull()
    split = with_pushdown_barrier(
        rows.withColumn("lines", F.when(touched, F.split("document.text", "\n"))),
        "lines",
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines")
    shortened = F.array_join(
        F.transform(kept, lambda number: F.get("lines", number)), "\n"
    )
    changes = {
        "text": F.when(touched, shortened).otherwise(F.col("document.text")),
        "removed_lines": F.coalesce("removed_lines", F.array()),
    }
    return with_pushdown_barrier(split.withColumns(changes).drop("lines"), "text")


def _winnow_lines(docs: DataFrame, surroundings: _LineContext) -> DataFrame:
    """A row for each selected line: the document's ``key``, the line's ``fingerprint`` and the lines ``near`` it."""

    def described(line: Column, number: Column) -> Column:
        words = F.size(F.array_remove(F.split(line, " "), ""))
        return F.struct(
            number.alias("number"), F.xxhash64(line).alias("hash"), words.alias("words")
        )

    def near(_: Column, place: Column) -> Column:
        steps = range(-surroundings.reach, surroundings.reach + 1)
        return F.array(*[F.get("lines", place + step) for step in steps])

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_INLINE_WHITESPACE))
    )
    lines = F.filter(F.transform(trimmed, described), lambda line: line["words"] > 0)
    hashed = with_pushdown_barrier(
        docs.select(document_key().alias("key"), lines.alias("lines")), "key", "lines"
    )
    positions = hashed.select(
        "key", F.explode(F.transform("lines", near)).alias("near")
    )
    [own] = surroundings.lines(0, 0)
    return positions.withColumn("fingerprint", own["hash"]).filter(
        surroundings.is_fingerprint()
    )


def _later_lines(positions: DataFrame, surroundings: _LineContext) -> DataFrame:
    """The ``key`` and ``removed_lines`` of each document with a run that occurred before."""
    shared = (
        positions.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    matched = join_salted(positions, materialize(shared), ["fingerprint"], "left_semi")
    extended = matched.select("key", "fingerprint", F.inline(surroundings.extensions()))
    runs = materialize(extended.filter(F.col("run").isNotNull()))

    same_run = ["fingerprint", "run"]
    place = F.struct("key", "first")
    origins = runs.groupBy(*same_run).agg(
        F.min(place).alias("origin"), F.count("*").alias("occurrences")
    )
    repeated = materialize(origins.filter("occurrences > 1").drop("occurrences"))
    later = join_salted(runs, repeated, same_run).filter(place > F.col("origin"))
    numbers = later.select(
        "key", F.explode(F.sequence("first", "last")).alias("number")
    )
    return numbers.groupBy("key").agg(
        F.sort_array(F.collect_set("number")).alias("removed_lines")
    )
