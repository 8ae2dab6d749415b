"""Numpy kernels that count, weigh and name the terms of whole documents inside Spark tasks.

Each kernel receives one row per document in Arrow batches through ``mapInArrow``, its terms or buckets as
lists, and gives one row per document. So a document's entries stay together from its text to its vector and
are never shuffled one by one. What a kernel looks up is a broadcast variable: the lexicon, or a table with
a row for each used bucket of a corpus.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from paperlens.operators.kernels import corpus_groups


def _as_lists(row, n, *columns):
    """Arrow lists of the entries of ``n`` documents; ``row`` has each entry's document, ascending."""
    offsets = pa.array(np.searchsorted(row, np.arange(n + 1)).astype(np.int32))
    return [pa.ListArray.from_arrays(offsets, c if isinstance(c, pa.Array) else pa.array(c)) for c in columns]


def _terms(batch, lexicon):
    """Terms of all documents of a batch in order: each one's document, its place there and its row in ``names``.

    ``lexicon`` has the known forms, a list of lemmas for each and the stop words. A form that is not known is
    its own term. Stop words and empty terms are left out.
    """
    forms, lemmas, stops = lexicon
    lists = batch.column("forms")
    lens = np.diff(lists.offsets.to_numpy())
    words = lists.flatten().dictionary_encode()
    known = pc.index_in(words.dictionary, value_set=forms)
    found = known.is_valid().to_numpy(zero_copy_only=False)
    meant = lemmas.take(known.drop_null())
    ends = np.cumsum(meant.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
    terms = pa.concat_arrays([words.dictionary.filter(known.is_null()), meant.flatten()]).dictionary_encode()
    # Where the terms of each different word begin, and how many it has.
    sizes, first = np.ones(len(found), np.int64), np.cumsum(~found) - 1
    sizes[found] = np.diff(ends, prepend=0)
    first[found] = (~found).sum() + ends - sizes[found]
    code = words.indices.to_numpy()
    repeats = sizes[code]
    row = np.repeat(np.repeat(np.arange(len(lens)), lens), repeats)
    place = np.repeat(np.arange(len(code)), repeats)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    term = terms.indices.to_numpy()[first[code][place] + nth].astype(np.int64)
    names = terms.dictionary
    dropped = pc.or_(pc.is_in(names, value_set=stops), pc.equal(names, "")).to_numpy(zero_copy_only=False)
    kept = ~dropped[term]
    return row[kept], place[kept], term[kept], names


def count_terms(batches, lexicon):
    """``corpus, doc_id, terms, counts``: how often each document has each of its terms."""
    for batch in batches:
        row, _, term, names = _terms(batch, lexicon.value)
        key, counts = np.unique(row * max(1, len(names)) + term, return_counts=True)
        row, term = np.divmod(key, max(1, len(names)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("corpus"), batch.column("doc_id"), *_as_lists(row, len(batch), names.take(pa.array(term)), counts)],
            ["corpus", "doc_id", "terms", "counts"])


def count_pairs(batches, lexicon):
    """``corpus, firsts, seconds, counts``: how often each document has two terms of letters next to each other."""
    for batch in batches:
        row, place, term, names = _terms(batch, lexicon.value)
        letters = pc.match_substring_regex(names, r"^\p{L}+$").to_numpy(zero_copy_only=False)[term]
        row, place, term = row[letters], place[letters], term[letters]
        near = np.flatnonzero((row[1:] == row[:-1]) & (place[1:] == place[:-1] + 1))
        # Sorted by document and pair, equal pairs lie together.
        row, first, second = row[near], term[near], term[near + 1]
        order = np.lexsort((second, first, row))
        row, first, second = row[order], first[order], second[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (first[1:] != first[:-1]) | (second[1:] != second[:-1])
        starts = np.flatnonzero(new)
        pairs = [names.take(pa.array(side[starts])) for side in (first, second)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("corpus"), *_as_lists(row[starts], len(batch), *pairs, np.diff(np.append(starts, len(row))))],
            ["corpus", "firsts", "seconds", "counts"])


def add_buckets(batches):
    """``corpus, doc_id, buckets, counts`` with every bucket of a document once, ascending, its counts added."""
    for batch in batches:
        buckets = batch.column("buckets")
        row = np.repeat(np.arange(len(batch)), np.diff(buckets.offsets.to_numpy()))
        key, at = np.unique((row << 32) + buckets.flatten().to_numpy(), return_inverse=True)
        counts = np.zeros(len(key), np.int64)
        np.add.at(counts, at, batch.column("counts").flatten().to_numpy())
        yield pa.RecordBatch.from_arrays(
            [batch.column("corpus"), batch.column("doc_id"),
             *_as_lists(key >> 32, len(batch), (key & 0xFFFFFFFF).astype(np.int32), counts)],
            ["corpus", "doc_id", "buckets", "counts"])


def weigh_buckets(batches, model, min_score, share, digits):
    """``corpus, doc_id, indices, values``: each document's highest TF-IDF scores, in bucket order.

    ``model.value`` maps a corpus to its buckets, ascending, and their IDF. ``share`` is a numerator and a
    denominator: so many of a document's positive scores are kept at most, if they are at least
    ``min_score``. Scores equal in ``digits`` decimals go by bucket.
    """
    for batch in batches:
        for corpus, rows, lens, idx, counts in corpus_groups(batch.rename_columns(["corpus", "doc_id", "indices", "values"])):
            buckets, idf = model.value.get(corpus, (np.zeros(0, np.int32), np.zeros(0)))
            score = counts * idf[np.searchsorted(buckets, idx)]
            row = np.repeat(np.arange(len(lens)), lens)
            budget = np.bincount(row[score > 0], minlength=len(lens)) * share[0] // share[1]
            high = np.flatnonzero(score >= min_score)
            best = high[np.lexsort((idx[high], -np.floor(score[high] * 10.0 ** digits + 0.5), row[high]))]
            place = np.arange(len(best)) - np.searchsorted(row[best], row[best])
            kept = np.sort(best[place < budget[row[best]]])
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(corpus, len(lens)), rows.column("doc_id"), *_as_lists(row[kept], len(lens), idx[kept], score[kept])],
                ["corpus", "doc_id", "indices", "values"])


def renumber_buckets(batches, model):
    """Vector rows over the used buckets of their corpus only, which ``model.value`` has for each corpus,
    ascending, with the same vectors as an MLlib column ``features``."""
    for batch in batches:
        for corpus, rows, lens, idx, vals in corpus_groups(batch):
            buckets, = model.value.get(corpus, (np.zeros(0, np.int32),))
            n = len(lens)
            indices, values = _as_lists(np.repeat(np.arange(n), lens), n, np.searchsorted(buckets, idx).astype(np.int32), vals)
            dim = pa.array(np.full(n, max(1, len(buckets)), np.int32))
            features = pa.StructArray.from_arrays([pa.array(np.zeros(n, np.int8)), dim, indices, values],
                                                  ["type", "size", "indices", "values"])
            yield pa.RecordBatch.from_arrays([pa.repeat(corpus, n), rows.column("doc_id"), dim, indices, values, features],
                                             ["corpus", "doc_id", "dim", "indices", "values", "features"])


def name_buckets(batches, model):
    """``corpus, doc_id, keywords, scores``: the positive entries of every vector, named by the term that
    ``model.value`` has for the bucket in this corpus, or by an empty string."""
    for batch in batches:
        for corpus, rows, lens, idx, vals in corpus_groups(batch):
            buckets, terms = model.value.get(corpus, (np.zeros(0, np.int32), pa.array([], pa.string())))
            row, positive = np.repeat(np.arange(len(lens)), lens), vals > 0
            idx = idx[positive]
            at = np.searchsorted(buckets, idx)
            missing = np.append(buckets, -1)[at] != idx
            names = pc.fill_null(terms.take(pa.array(at, mask=missing)), "")
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(corpus, len(lens)), rows.column("doc_id"), *_as_lists(row[positive], len(lens), names, vals[positive])],
                ["corpus", "doc_id", "keywords", "scores"])


cloudpickle.register_pickle_by_value(sys.modules[__name__])
