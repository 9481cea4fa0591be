"""Line-level deduplication: remove blocks of lines that already appear in an earlier document.

Any two documents that share a rare line, of any length, form a candidate pair. For a frequent (boilerplate) line, each
document is paired only with the first one containing it, since the others would yield the same blocks. Each pair is
aligned by patience diff on line hashes, and unmatched lines are realigned to detect moved or repeated blocks. Only
lines aligned by the diff are deleted, and the result is equivalent to aligning each document with every earlier one.
The full text is shuffled only once, to apply the deletions.
"""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridreach.llm.frames import (
    join_back,
    scratch_tables,
    unique_column_name,
    sanitised_text,
)
from gridreach.session import checkpoint

_PADDING = " \t\x0b\x0c\r"
# Alignment input row types, in sort order: the document's own lines, then each partner's lines.
_OWN, _PARTNER = range(2)
_DELETIONS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "digest": pa.int64(), "deleted": pa.list_(pa.bool_())}
)
_DELETIONS_PER_BATCH = 1024
_LONG_PARTNER_LINES = 1024
# Align moved passages in batches to avoid quadratic work on a reversed text.
_PASSAGES_PER_DIFF = 16


def remove_repeated_lines(
    docs: DataFrame,
    rare_documents: int = 1000,
    min_block_chars: int = 20,
    boilerplate_documents: int = 10,
) -> DataFrame:
    """Remove duplicate blocks of lines from ``text`` and add the number of deleted lines as ``lines_removed``.

    Documents are ordered by ``doc_id``, and lines are trimmed before comparison. A line is rare if it appears in fewer
    than ``boilerplate_documents`` documents, and boilerplate otherwise. Consecutive lines shared with earlier documents
    are removed if they total at least ``min_block_chars`` characters, contain boilerplate or make up the whole
    document, so short coincidental matches are kept. Moved and repeated blocks are also removed, except for a rare
    line below that length that moved on its own. Blank lines never match and are removed only inside a block.

    All documents containing a rare line are paired with each other, so the cost per line grows with
    ``boilerplate_documents``. ``rare_documents`` only affects performance: pairs for lines with a higher document
    frequency are spread over several tasks and carry only the part of the earlier document they need.

    An exact duplicate of an earlier document becomes an empty string. Repeats within a document are kept. Null or empty
    texts and rows with a null id pass through unchanged. Rows with the same id are not compared with each other, and
    duplicate rows get the same result. Texts are never truncated.
    """
    doc_id = F.col("doc_id").cast("long")
    digest = F.xxhash64("text")
    lines = F.split(sanitised_text(), "\n")
    with scratch_tables(docs.sparkSession) as materialise:
        trimmed = F.transform(lines, lambda line: F.btrim(line, F.lit(_PADDING)))
        hashed_docs = materialise(
            docs.filter(doc_id.isNotNull())
            .select(
                doc_id.alias("doc_id"), digest.alias("digest"), trimmed.alias("lines")
            )
            .select(
                "doc_id",
                "digest",
                _transform_lines("xxhash64", "hashes"),
                _transform_lines("length", "lengths"),
            )
            .dropDuplicates(["doc_id", "digest"])
        )
        pairs = materialise(
            _find_candidate_pairs(
                materialise(_build_shared_line_index(hashed_docs)),
                boilerplate_documents,
            )
        )
        partners = _join_partner_lines(hashed_docs, pairs, rare_documents).withColumn(
            "kind", F.lit(_PARTNER)
        )
        diff_input = hashed_docs.withColumn("kind", F.lit(_OWN)).unionByName(
            partners, allowMissingColumns=True
        )
        align = partial(_align_batches, min_block_chars=min_block_chars)
        deletions = checkpoint(
            diff_input.repartition("doc_id")
            .sortWithinPartitions("doc_id", "digest", "kind")
            .mapInArrow(align, "doc_id long, digest long, deleted array<boolean>")
        )

    temp_col = unique_column_name(docs, "cut")
    deletion = F.col(temp_col)
    deleted = F.col(temp_col)["deleted"]
    join_condition = (doc_id == deletion["doc_id"]) & (digest == deletion["digest"])
    deduplicated_text = F.array_join(
        F.filter(lines, lambda _, place: ~deleted[place]), "\n"
    )
    output_cols = {
        "text": F.when(deletion.isNull(), F.col("text")).otherwise(deduplicated_text),
        "lines_removed": F.coalesce(
            F.array_size(F.filter(deleted, lambda flag: flag)), F.lit(0)
        ).cast("long"),
    }
    return (
        docs.join(
            deletions.select(F.struct("*").alias(temp_col)), join_condition, "left"
        )
        .withColumns(output_cols)
        .drop(temp_col)
    )


def patience_matches(
    earlier: Sequence[int], later: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Yield the pairs of positions matched by patience diff, in no particular order.

    Match the common prefix and suffix, then the longest common subsequence of the lines that are unique on both sides,
    and repeat on the gaps between those matches.
    """
    gaps = [(0, len(earlier), 0, len(later))]
    while gaps:
        start, stop, later_start, later_stop = gaps.pop()
        while (
            start < stop
            and later_start < later_stop
            and earlier[start] == later[later_start]
        ):
            yield start, later_start
            start, later_start = start + 1, later_start + 1
        while (
            start < stop
            and later_start < later_stop
            and earlier[stop - 1] == later[later_stop - 1]
        ):
            stop, later_stop = stop - 1, later_stop - 1
            yield stop, later_stop
        earlier_unique, later_unique = _unique_line_positions(
            earlier, start, stop
        ), _unique_line_positions(later, later_start, later_stop)
        anchors = _longest_increasing_subsequence(
            (earlier_unique[line], pos)
            for line, pos in later_unique.items()
            if line in earlier_unique
        )
        for pos, later_pos in anchors:
            yield pos, later_pos
            gaps.append((start, pos, later_start, later_pos))
            start, later_start = pos + 1, later_pos + 1
        if anchors:
            gaps.append((start, stop, later_start, later_stop))


def _unique_line_positions(
    lines: Sequence[int], start: int, stop: int
) -> dict[int, int]:
    counts = Counter(lines[start:stop])
    return {lines[pos]: pos for pos in range(start, stop) if counts[lines[pos]] == 1}


def _longest_increasing_subsequence(
    pairs: Iterable[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Find the longest increasing subsequence using patience sorting."""
    pile_tops, predecessors = [], {}
    for pair in pairs:
        pile = bisect_left(pile_tops, pair)
        predecessors[pair] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]


def _transform_lines(sql_function: str, alias: str) -> Column:
    """Apply a SQL function to each line, mapping blank lines to null."""
    return F.expr(
        f"transform(lines, line -> IF(line = '', NULL, {sql_function}(line))) AS {alias}"
    )


def _build_shared_line_index(hashed_docs: DataFrame) -> DataFrame:
    """Build an inverted index with one row per shared line and document containing it.

    ``holders`` is the line's document frequency, and ``first`` is the smallest ``doc_id`` that contains it.
    """
    postings = hashed_docs.select(
        "doc_id", "digest", F.explode(F.array_distinct("hashes")).alias("line")
    ).dropna()
    line_stats = postings.groupBy("line").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("first")
    )
    return join_back(postings, line_stats.filter("holders > 1"), "line")


def _find_candidate_pairs(
    line_index: DataFrame, boilerplate_documents: int
) -> DataFrame:
    """Return one row per document and earlier ``partner``.

    ``rare`` flags pairs that share a rare line, and ``boilerplate`` lists the boilerplate lines that produced the pair.
    """
    is_rare = F.col("holders") < boilerplate_documents
    rare_lines = line_index.filter(is_rare)
    rare_pairs = rare_lines.join(
        rare_lines.select("line", F.col("doc_id").alias("partner")), "line"
    )
    boilerplate_pairs = line_index.filter(~is_rare).withColumn(
        "partner", F.col("first")
    )
    pairs = rare_pairs.unionByName(boilerplate_pairs).filter("partner < doc_id")
    return pairs.groupBy("doc_id", "digest", "partner").agg(
        F.bool_or(is_rare).alias("rare"),
        F.collect_list(F.when(~is_rare, F.col("line"))).alias("boilerplate"),
        F.min("holders").alias("fewest_holders"),
        F.max("holders").alias("holders"),
    )


def _join_partner_lines(
    hashed_docs: DataFrame, pairs: DataFrame, rare_documents: int
) -> DataFrame:
    """Join each pair to its partner's line hashes. Partners stay in separate rows, as their total size is unbounded.

    All of a partner's lines are included, unless it shares only boilerplate and is very long or has a high fan-out.
    In that case only the lines that produced the pair are included, which gives the same alignment.
    """
    partner_hashes = hashed_docs.select(F.col("doc_id").alias("partner"), "hashes")
    is_hot = F.col("holders") > rare_documents
    partners = (
        pairs.filter(~is_hot)
        .join(partner_hashes, "partner")
        .unionByName(join_back(pairs.filter(is_hot), partner_hashes, "partner"))
    )
    within_limits = (F.col("fewest_holders") <= rare_documents) & (
        F.array_size("hashes") <= _LONG_PARTNER_LINES
    )
    lines = F.when(F.col("rare") | within_limits, F.col("hashes")).otherwise(
        F.array_intersect("hashes", "boilerplate")
    )
    return partners.select("doc_id", "digest", lines.alias("hashes"), "boilerplate")


def _align_batches(
    batches: Iterator[pa.RecordBatch], min_block_chars: int
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    deletions = []
    for (doc_id, digest), doc_rows in groupby(rows, itemgetter("doc_id", "digest")):
        own_row = next(doc_rows)
        document = _Document(own_row["hashes"], own_row["lengths"], min_block_chars)
        for partner in doc_rows:
            document.align(partner["hashes"], partner["boilerplate"])
        if any(deleted := document.deleted_lines()):
            deletions.append({"doc_id": doc_id, "digest": digest, "deleted": deleted})
        if len(deletions) == _DELETIONS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(deletions, _DELETIONS_SCHEMA)
            deletions = []
    yield pa.RecordBatch.from_pylist(deletions, _DELETIONS_SCHEMA)


class _Document:
    """Tracks which of a document's non-blank lines match lines in earlier documents."""

    def __init__(
        self, hashes: list[int | None], lengths: list[int | None], min_block_chars: int
    ) -> None:
        self._line_count = len(hashes)
        self._min_block_chars = min_block_chars
        self._numbers = [
            line_number for line_number, line in enumerate(hashes) if line is not None
        ]
        self._lines = [hashes[line_number] for line_number in self._numbers]
        self._lengths = [lengths[line_number] for line_number in self._numbers]
        self._common: set[int] = set()
        self._boilerplate: set[int] = set()
        self._places = defaultdict(list)
        for pos, line in enumerate(self._lines):
            self._places[line].append(pos)

    def align(
        self, partner_hashes: list[int | None], boilerplate: Iterable[int]
    ) -> None:
        """Record blocks shared with an earlier document. Only shared lines are visited, whatever this one's length."""
        self._boilerplate.update(self._places_of(boilerplate))
        earlier = [line for line in partner_hashes if line is not None]
        shared = self._places_of(earlier)
        aligned = self._diff([line for line in earlier if line in self._places], shared)
        self._common |= aligned
        if unmatched := [pos for pos in shared if pos not in aligned]:
            adjacent_pairs = set(pairwise(earlier))
            for moved in self._realign(earlier, unmatched):
                self._common.update(
                    pos
                    for pos in moved
                    if not self._is_stray(pos, moved, adjacent_pairs)
                )

    def deleted_lines(self) -> list[bool]:
        """Return a deletion mask over all lines, including blank ones, that marks the significant duplicate blocks."""
        if self._lines and len(self._common) == len(self._lines):
            return [True] * self._line_count
        deleted = [False] * self._line_count
        for is_common, run in groupby(
            range(len(self._lines)), self._common.__contains__
        ):
            if is_common and self._is_no_chance(block := list(run)):
                first = self._numbers[block[0]]
                last = self._numbers[block[-1]]
                deleted[first : last + 1] = [True] * (last + 1 - first)
        return deleted

    def _diff(self, earlier: list[int], places: list[int]) -> set[int]:
        """Return the positions in ``places`` that patience diff aligns with the earlier lines."""
        return {
            places[match]
            for _, match in patience_matches(
                earlier, [self._lines[pos] for pos in places]
            )
        }

    def _realign(self, earlier: list[int], unmatched: list[int]) -> Iterator[set[int]]:
        """Yield the positions aligned by each extra diff pass. Each pass deduplicates lines so all can be anchors."""
        ranks = {line: rank for rank, line in enumerate(dict.fromkeys(earlier))}
        rank_pairs = pairwise(ranks[self._lines[pos]] for pos in unmatched)
        passage_ids = dict(
            zip(
                unmatched,
                accumulate(
                    (rank <= previous for previous, rank in rank_pairs), initial=0
                ),
            )
        )
        for _, batch in groupby(
            unmatched, lambda place: passage_ids[place] // _PASSAGES_PER_DIFF
        ):
            remaining = list(batch)
            while remaining:
                first_positions = {self._lines[pos]: pos for pos in reversed(remaining)}
                if not (
                    aligned := self._diff(
                        sorted(first_positions, key=ranks.get),
                        sorted(first_positions.values()),
                    )
                ):
                    break
                yield aligned
                remaining = [pos for pos in remaining if pos not in aligned]

    def _is_stray(
        self, place: int, moved: set[int], links: set[tuple[int, int]]
    ) -> bool:
        """Check whether a moved line is a short, rare and isolated match.

        A line is isolated if neither neighbour was aligned in the same pass or adjacent to it in the earlier document.
        """
        context = self._lines[max(place - 1, 0) : place + 2]
        is_isolated = moved.isdisjoint((place - 1, place + 1)) and links.isdisjoint(
            pairwise(context)
        )
        return is_isolated and not self._is_no_chance([place])

    def _is_no_chance(self, block: Sequence[int]) -> bool:
        long_enough = sum(self._lengths[pos] for pos in block) >= self._min_block_chars
        return long_enough or not self._boilerplate.isdisjoint(block)

    def _places_of(self, lines: Iterable[int]) -> list[int]:
        return sorted(pos for line in set(lines) for pos in self._places.get(line, ()))
