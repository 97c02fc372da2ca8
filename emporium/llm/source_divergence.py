"""How far the word use of sources differs from one another, within each language.

Word shares are compared with Gustavson's row-by-row scheme for sparse
products: each source scatters its terms through a term-major index into one
dense accumulator over its peers, so the pairs of sources that share a term are
never listed. A term that a source lacks still has a smoothed share there, the
baseline: sums start as if every peer lacked all terms and are then corrected
for the terms it has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.storage import stored
from emporium.llm.texts import LETTERS, expand, slices, split_words
from emporium.operators.ranking import top_k_per_group

#: Index entries that one task holds at a time, about, and the least number of parts the terms of a language are dealt to.
BLOCK_ENTRIES, LEAST_BLOCKS = 500_000, 32
#: The smoothed share of a term in billionths, in whole numbers of any size.
SHARE = "1 + (1000000000 * (cast({count} as decimal(20,0)) + 5)) div (cast({total} as decimal(20,0)) + 5 * terms)"


def _lower_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The strings data[starts[i]:ends[i]] with A-Z in lower case."""
    sizes = ends - starts
    taken = data[expand(starts, sizes)]
    taken = np.where((taken >= 0x41) & (taken <= 0x5A), taken + 32, taken).astype(np.uint8)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(taken)])


def _term_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term in each group of a slice; a group also has a row of 0 for the empty term."""
    for batch in batches:
        for part, texts in slices(batch, batch.column("text")):
            lang, source = (part.column(name).dictionary_encode() for name in ("lang", "source"))
            code = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            groups, group_of = np.unique(code, return_inverse=True)

            words = split_words(texts, LETTERS)
            _, first, term = np.unique(words.hashes(), return_index=True, return_inverse=True)
            n_terms = max(1, len(first))
            in_text, times = np.unique(np.repeat(np.arange(len(texts)), words.counts) * n_terms + term, return_counts=True)
            cells, cell = np.unique(group_of[in_text // n_terms] * n_terms + in_text % n_terms, return_inverse=True)
            documents = np.bincount(cell, minlength=len(cells))
            count = np.zeros(len(cells), dtype=np.int64)
            np.add.at(count, cell, times)

            terms = _lower_strings(words.data, words.starts[first], words.ends[first]).take(pa.array(cells % n_terms))
            group = groups[np.concatenate([np.arange(len(groups)), cells // n_terms])]
            none = np.zeros(len(groups), dtype=np.int64)
            columns = [lang.dictionary.take(pa.array(group // len(source.dictionary))), source.dictionary.take(pa.array(group % len(source.dictionary)))]
            columns += [pa.concat_arrays([pa.array([""] * len(groups), pa.string()), terms])]
            columns += [pa.array(np.concatenate([none, values])) for values in (count, documents)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "count", "documents"])


def distances_to(values: np.ndarray, points: np.ndarray) -> np.ndarray:
    """For each point, the sum of its distances to all values, in whole numbers."""
    values = np.sort(values)
    sums = np.concatenate([[0], np.cumsum(values)])
    below = np.searchsorted(values, points)
    return points * (2 * below - len(values)) + sums[-1] - 2 * sums[below]


def peer_distances(term: np.ndarray, source: np.ndarray, share: np.ndarray, baseline: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """For each source g of ``rows``, an accumulator over all peers h; acc_g[h] + acc_h[g] is the sum of |share_g - share_h| over all terms.

    Entry i says that source[i] has share[i] of term[i]; elsewhere a source has its baseline.
    """
    n_terms = int(term.max(initial=-1)) + 1
    by_term, by_source = np.argsort(term, kind="stable"), np.argsort(source, kind="stable")
    peers, shares = source[by_term], share[by_term]
    begin = np.searchsorted(term[by_term], np.arange(n_terms + 1))
    own_entries = np.searchsorted(source[by_source], np.arange(len(baseline) + 1))
    for g in rows:
        own, mine = baseline[g], by_source[own_entries[g] : own_entries[g + 1]]
        apart = np.abs(own - baseline)
        total = distances_to(share[mine], baseline) - len(mine) * apart
        total[g + 1 :] += n_terms * apart[g + 1 :]
        sizes = begin[term[mine] + 1] - begin[term[mine]]
        at = expand(begin[term[mine]], sizes)
        p, h, q = np.repeat(share[mine], sizes), peers[at], shares[at]
        later = h > g
        p, h, q = p[later], h[later], q[later]
        np.add.at(total, h, np.abs(p - q) - np.abs(p - baseline[h]) - np.abs(q - own) + apart[h])
        yield total


def _block_distances(entries: pa.Table, groups: pa.Table) -> pa.Table:
    """Parts of the distances between some sources of a language and all others, over one block of its terms."""
    groups = groups.sort_by("source")
    names, n = groups.column("source").combine_chunks(), len(groups)
    rows = np.flatnonzero(groups.column("mine").to_numpy(zero_copy_only=False))
    terms = pc.unique(entries.column("term"))
    term, source = (pc.index_in(entries.column(name), values).to_numpy().astype(np.int64) for name, values in (("term", terms), ("source", names)))
    sums = list(peer_distances(term, source, entries.column("share").to_numpy(), groups.column("baseline").to_numpy(), rows))
    a, b = np.repeat(rows, n), np.tile(np.arange(n), len(rows))
    apart = np.flatnonzero(a != b)
    low, high = (names.take(pa.array(f(a, b)[apart])) for f in (np.minimum, np.maximum))
    lang = groups.column("lang").combine_chunks().take(pa.array(np.zeros(len(apart), dtype=np.int64)))
    return pa.table({"lang": lang, "low": low, "high": high, "value": np.concatenate([np.zeros(0, np.int64), *sums])[apart]})


def source_divergence(docs: DataFrame, min_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """Compare the sources of each language by their shares of common terms (docs: text, lang, source).

    Terms are runs of letters, A-Z counted as a-z; a language keeps those in
    ``min_documents`` of its documents or more. A source's share of a term is
    1 + floor(10^9 * (count + 5) / (all its counts + 5 * kept terms)), so absent
    terms have a share too. Null texts, languages and sources count as empty
    ones, and a source without any kept term is compared like the others.

    Returns lang, source, part, item, value, rank. Part ``pair``: every other
    source of the language and the summed difference of all shares. Part
    ``term``: the ``top_terms`` terms whose share most exceeds the language's.
    Equal values are ranked by item. An empty table gives no rows.
    """
    texts = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    partial = texts.mapInArrow(_term_counts, "lang string, source string, term string, count bigint, documents bigint")
    counts = stored(partial.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")), "term-counts")

    common = counts.where("term != ''").groupBy("lang", "term").agg(F.sum("count").alias("lang_count"), F.sum("documents").alias("documents")).where(F.col("documents") >= min_documents)
    common = stored(common.drop("documents"), "common-terms")
    langs = common.groupBy("lang").agg(F.sum("lang_count").alias("lang_total"), F.count("*").alias("terms"))
    kept = stored(counts.join(common, ["lang", "term"]).select("lang", "source", "term", "count", "lang_count"), "kept-terms")
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = stored(groups.fillna(0, ["total", "terms", "lang_total"]), "sources")

    share = lambda count, total: F.expr(SHARE.format(count=count, total=total))
    shares = kept.join(groups, ["lang", "source"]).select("lang", "source", "term", share("count", "total").alias("share"), share("lang_count", "lang_total").alias("usual"))
    shares = stored(shares, "term-shares")
    above = shares.where("share > usual").select("lang", "source", "term", (F.col("share") - F.col("usual")).alias("value"))
    terms = top_k_per_group(above, ["lang", "source"], [F.desc("value"), F.asc("term")], top_terms, salt_cols=["term"])

    #: A language with very many sources also has its accumulators dealt to several tasks.
    peers = groups.groupBy("lang").agg(F.ceil(F.count("*") * F.count("*") / 4_000_000).cast("int").alias("parts"))
    blocks = max(LEAST_BLOCKS, shares.count() // BLOCK_ENTRIES)
    each_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    entries = shares.join(peers, "lang").select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("block"), each_part)
    baseline = F.when(F.col("terms") > 0, F.expr(SHARE.format(count="0", total="total"))).otherwise(0)
    rows = groups.join(peers, "lang").select("lang", "source", baseline.alias("baseline"), "parts", each_part).select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    rows = rows.select("lang", "source", "baseline", (F.pmod(F.xxhash64("source"), F.col("parts")) == F.col("part")).alias("mine"), "block", "part")
    key = ["lang", "block", "part"]
    found = entries.groupBy(key).cogroup(rows.groupBy(key)).applyInArrow(_block_distances, "lang string, low string, high string, value bigint")
    sums = stored(found.groupBy("lang", "low", "high").agg(F.sum("value").alias("value")), "distances")
    pairs = sums.select("lang", F.explode(F.array(*(F.struct(F.col(a).alias("source"), F.col(b).alias("item")) for a, b in (("low", "high"), ("high", "low"))))).alias("pair"), "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = pairs.select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value").withColumn("rank", rank)
    return pairs.union(terms.select("lang", "source", F.lit("term"), "term", "value", "rank"))
