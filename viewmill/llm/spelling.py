"""Groups spelling variants in a corpus by mapping each rare word to a much more frequent one at edit distance 1.

A single edit leaves one half of a word unchanged. Words are therefore sharded by each of their halves, which co-locates
every pair of neighbors while searching each word in only a few shards. Each shard is indexed and searched independently
with `VocabularyIndex`. When too many words share a half, the other half is bisected until the group fits in a shard.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.functions.columns import (
    explode_records,
    explode_literals,
    fill_null,
    all_not_null,
    record,
)
from viewmill.llm.fm_index import VocabularyIndex
from viewmill.operators.frames import project, union_all, summarise, collect_aggregates
from viewmill.operators.joins import lookup_join
from viewmill.session import get_shuffle_partitions, get_task_slots
from viewmill.sources.storage import Stage, scratch, stage

LATIN_WORD_PATTERN = "[A-Za-zÀ-ÿ]+"

# An index uses about 100 bytes per letter.
SHARD_LETTERS = 250_000

_PAIRS_SCHEMA = "word string, n long, near string, near_n long"


def find_spelling_variants(
    docs: DataFrame,
    *,
    pattern: str = LATIN_WORD_PATTERN,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
) -> DataFrame:
    """Run `group_variants` on the words in `text` with at least `min_length` code points and `min_count` occurrences.

    Texts are not truncated; null and empty texts have no words. Duplicate rows are each counted, other columns are
    ignored, and empty input gives empty output.
    """
    counts = count_words(docs, pattern, min_length)
    return group_variants(counts.filter(F.col("n") >= min_count), dominance)


def count_words(
    docs: DataFrame, pattern: str = LATIN_WORD_PATTERN, min_length: int = 1
) -> DataFrame:
    """Return each `word` matching `pattern`, with ASCII letters lowercased, and its occurrence count `n`."""
    tokens = project(
        docs, word=F.explode(F.regexp_extract_all("text", F.lit(pattern), 0))
    )
    counts = summarise(
        tokens.filter(F.length("word") >= min_length), "word", n=F.count("*")
    )
    return summarise(
        counts,
        F.translate("word", ascii_uppercase, ascii_lowercase).alias("word"),
        n=F.sum("n"),
    )


def group_variants(
    counts: DataFrame, dominance: float = 2, shard_letters: int = SHARD_LETTERS
) -> DataFrame:
    """Return each `word` and count `n` with its `form`, `root`, neighbor count `n_near` and form count `form_n`.

    Neighbors differ by one inserted, deleted or substituted code point. A word's form is its most frequent neighbor,
    with ties broken lexicographically, if that neighbor is at least `dominance` times as frequent; otherwise it is
    null. The root is the last word in the chain of forms, or the word itself if it has no form.

    Counts of duplicate words are summed. Null and empty words, and rows without a positive count, are dropped. Words
    may have any length. `shard_letters` bounds per-task memory and does not affect the result.
    """
    if dominance <= 1:
        raise ValueError("dominance must be above 1, or forms could run in a circle")
    with scratch(counts.sparkSession) as keep:
        words = keep(
            summarise(
                counts.filter("word != '' and n > 0"), "word", n=F.sum("n").cast("long")
            )
        )
        word = F.struct("word", "n")
        neighbor = record(word=F.col("near"), n=F.col("near_n"))
        edges = find_single_edit_pairs(words, shard_letters, keep).select(
            explode_records(
                [record(this=word, that=neighbor), record(this=neighbor, that=word)]
            )
        )
        candidate = record(rarity=-F.col("that.n"), form=F.col("that.word"))
        best_candidate = F.min(
            F.when(F.col("that.n") >= dominance * F.col("this.n"), candidate)
        )
        word_stats = words.join(
            summarise(edges, "this.word", n_near=F.count("*"), best=best_candidate),
            "word",
            "left",
        )
        forms = keep(
            project(
                word_stats.fillna(0),
                "word",
                "best.form",
                "n",
                "n_near",
                form_n=-F.col("best.rarity"),
            )
        )
        with_roots = forms.join(_resolve_roots(forms, keep), "word", "left").withColumn(
            "root", F.coalesce("root", "word")
        )
        return stage(with_roots.select("word", "form", "root", "n", "n_near", "form_n"))


def find_single_edit_pairs(
    words: DataFrame, shard_letters: int = SHARD_LETTERS, keep: Stage = stage
) -> DataFrame:
    """Return each pair of words at edit distance 1 exactly once, as (`word`, `n`, `near`, `near_n`).

    The input must contain distinct (`word`, `n`) rows. The number of neighbors per word is bounded by its length and
    the alphabet size, regardless of vocabulary size.
    """
    spark = words.sparkSession
    # Each word is a query at its own length, and a match candidate at that length and at length + 1.
    by_length = words.withColumn(
        "length", explode_literals([F.length("word"), F.length("word") + 1])
    )
    pending = project(by_length, "word", "n", "length", first=F.lit(0), end="length")
    assigned_dfs, total_letters = [], 0
    while True:
        halves = _bisect_edit_range(pending)
        groups = keep(_find_candidate_groups(halves, shard_letters))
        stats = collect_aggregates(
            groups,
            fitting=F.sum(F.when(F.col("fits"), F.col("letters"))),
            left=F.count_if(~F.col("fits")),
        )
        assigned_dfs.append(
            lookup_join(
                halves, groups.filter("fits").select("group"), "group", "left_semi"
            )
        )
        total_letters += stats["fitting"] or 0
        if not stats["left"]:
            break
        pending = keep(
            lookup_join(
                halves, groups.filter("not fits").select("group"), "group", "left_semi"
            )
        )
    n_shards = max(get_task_slots(spark), total_letters // shard_letters + 1)
    sharded = (
        union_all(assigned_dfs)
        .withColumn("shard", F.pmod("group", F.lit(n_shards)).cast("int"))
        .drop("group")
    )
    by_shard = sharded.repartitionById(
        min(n_shards, get_shuffle_partitions(spark)), "shard"
    ).groupBy("shard")
    return by_shard.applyInArrow(_search_shard, _PAIRS_SCHEMA)


def _bisect_edit_range(rows: DataFrame) -> DataFrame:
    """Bisect the candidate edit range [`first`, `end`). Words in the same `group` are identical outside the range."""
    start = F.col("first")
    end = F.col("end")
    length = F.col("length")
    midpoint = F.shiftright(start + end, 1)
    subranges = [record(first=start, end=midpoint), record(first=midpoint, end=end)]
    group_key = F.xxhash64(
        length, start, end, F.left("word", start), F.right("word", length - end)
    )
    return (
        rows.select("word", "n", "length", explode_records(subranges))
        .filter(start < end)
        .withColumn("group", group_key)
    )


def _find_candidate_groups(halves: DataFrame, shard_letters: int) -> DataFrame:
    """Return the groups that contain a query word and at least one other word.

    `fits` is true if the group fits in a shard or cannot be split further.
    """
    n_letters = F.sum(F.col("length") + 1)
    groups = summarise(
        halves,
        "group",
        letters=n_letters,
        fits=(n_letters <= shard_letters) | (F.max(F.col("end") - F.col("first")) == 1),
        telling=(F.count("*") > 1) & F.bool_or(F.length("word") == F.col("length")),
    )
    return groups.filter("telling").drop("telling")


def _search_shard(rows: pa.Table) -> pa.Table:
    words = rows["word"].combine_chunks().dictionary_encode()
    index = VocabularyIndex(words.dictionary.to_pylist())
    word_ids = words.indices.to_numpy()
    lengths, starts, ends = (
        rows[name].to_numpy() for name in ("length", "first", "end")
    )
    is_query = index.lengths[word_ids] == lengths
    query_ids, neighbor_ids = index.near(
        word_ids[is_query], starts[is_query], ends[is_query]
    )
    counts = np.zeros(len(words.dictionary), np.int64)
    counts[word_ids] = rows["n"].to_numpy()
    decode = words.dictionary.take
    return pa.table(
        {
            "word": decode(query_ids),
            "n": counts[query_ids],
            "near": decode(neighbor_ids),
            "near_n": counts[neighbor_ids],
        }
    )


def _resolve_roots(forms: DataFrame, keep: Stage) -> DataFrame:
    """Resolve the root of each word that has a form, using pointer jumping.

    Each iteration doubles the number of hops and processes only unresolved words.
    """
    pointers = project(
        forms.filter(all_not_null("form")), "word", root="form", is_open=F.lit(True)
    )
    resolved_dfs = []
    while not pointers.isEmpty():
        next_hops = project(
            union_all([pointers, *resolved_dfs]),
            root="word",
            further="root",
            goes_on="is_open",
        )
        joined = lookup_join(pointers, next_hops, "root")
        updated = keep(
            project(
                joined,
                "word",
                root=F.coalesce("further", "root"),
                is_open=fill_null("goes_on", False),
            )
        )
        resolved_dfs.append(updated.filter("not is_open"))
        pointers = updated.filter("is_open")
    return union_all(resolved_dfs or [pointers]).drop("is_open")
