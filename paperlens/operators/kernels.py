"""Numpy kernels that run inside Spark tasks over Arrow batches of sparse document vectors.

Each kernel receives the rows of one task (``corpus, doc_id, indices, values``) in Arrow batches
through ``mapInPandas`` or ``mapInArrow`` and a broadcast variable holding a small per-corpus model: a
block of directions, a set of centres. A kernel never sees more than its own task's documents; sums
across tasks are left to Spark aggregations.

Kernels that run in every round of a fit keep one sum per task, as large as the model, and emit it when the
task's documents end.

Models are indexed by a sorted array of bucket ids per corpus; a document's bucket is looked up with
``searchsorted``, and a bucket the model does not hold counts as a zero coordinate.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Numbers of a slice of documents held at once, 8 bytes each: a dense matrix or entries x centres.
SLICE_NUMBERS = 1 << 19
# Documents are multiplied as dense matrices if these have at most so many numbers for each entry.
DENSE_NUMBERS = 16


def unpack(grp):
    """Concatenated bucket indices and values of a group of vector rows, with row lengths."""
    lens = np.fromiter((len(x) for x in grp["indices"]), dtype=np.int64, count=len(grp))
    if lens.sum() == 0:
        return lens, np.zeros(0, np.int64), np.zeros(0)
    idx = np.concatenate([np.asarray(x, dtype=np.int64) for x in grp["indices"]])
    vals = np.concatenate([np.asarray(x, dtype=np.float64) for x in grp["values"]])
    return lens, idx, vals


def corpus_groups(batch):
    """``corpus, rows, lens, idx, vals`` for each corpus of an Arrow batch of vector rows: the rows, their
    lengths and their concatenated bucket indices and values."""
    names = batch.column("corpus").dictionary_encode()
    codes = names.indices.to_numpy()
    for code, corpus in enumerate(names.dictionary.to_pylist()):
        mine = np.flatnonzero(codes == code)
        rows = batch if len(mine) == len(codes) else batch.take(pa.array(mine))
        indices = rows.column("indices")
        yield (corpus, rows, np.diff(indices.offsets.to_numpy()), indices.flatten().to_numpy(),
               rows.column("values").flatten().to_numpy())


def dense_slices(lens, idx, vals, width):
    """``rows, used, dense``: all rows in slices, each as a dense matrix over the buckets that it uses.

    ``used`` selects these of the ``width`` buckets. A slice has at most ``SLICE_NUMBERS`` numbers, or one row.
    """
    ends = np.cumsum(lens)
    first = 0
    while first < len(lens):
        begin = ends[first] - lens[first]
        sizes = np.arange(1, len(lens) - first + 1) * np.minimum(ends[first:] - begin, width)
        last = first + max(1, int(np.searchsorted(sizes, SLICE_NUMBERS, side="right")))
        cols, n = idx[begin:ends[last - 1]], last - first
        present = np.zeros(width, bool)
        present[cols] = True
        used, size = slice(None), width
        if not present.all():
            used = np.flatnonzero(present)
            size = len(used)
            cols = (np.cumsum(present) - 1)[cols]
        at = np.repeat(np.arange(n) * size, lens[first:last]) + cols
        dense = np.bincount(at, weights=vals[begin:ends[last - 1]], minlength=n * size)
        yield slice(first, last), used, dense.reshape(n, size)
        first = last


def _starts(lens):
    """Offsets of the non-empty rows' first entries."""
    return np.concatenate([[0], np.cumsum(lens)[:-1]])[lens > 0]


def _lookup(buckets, idx):
    """Row of each bucket in the sorted, non-empty ``buckets`` and whether the model holds it."""
    pos = np.minimum(np.searchsorted(buckets, idx), len(buckets) - 1)
    return pos, buckets[pos] == idx


def fold_block(batches, model, width):
    """Partial ``A_p^T (A_p V)`` of the task's documents, per (corpus, bucket row ``j``).

    ``model.value`` maps a corpus to ``(buckets, V)``; every bucket of the corpus is in ``buckets``.
    """
    blocks = model.value
    sums = {}
    for batch in batches:
        for corpus, _, lens, idx, vals in corpus_groups(batch):
            if corpus not in blocks or len(idx) == 0:
                continue
            buckets, v = blocks[corpus]
            z = sums.setdefault(corpus, np.zeros_like(v))
            for _, used, dense in dense_slices(lens, np.searchsorted(buckets, idx), vals, len(buckets)):
                z[used] += dense.T @ (dense @ v[used])
    for corpus, z in sums.items():
        j = np.flatnonzero(z.any(axis=1))
        cols = [pa.array(z[j, i]) if i < z.shape[1] else pa.array(np.zeros(len(j))) for i in range(width)]
        yield pa.RecordBatch.from_arrays([pa.repeat(corpus, len(j)), pa.array(j.astype(np.int32)), *cols],
                                         ["corpus", "j", *(f"z{i}" for i in range(width))])


def project_rows(batches, model):
    """``X1, X2`` of every document: its row times two directions, minus a per-corpus offset.

    ``model.value`` maps a corpus to ``(buckets, D, offset)`` with ``D`` of shape (buckets, 2).
    Documents of corpora without a model get 0.
    """
    import pandas as pd

    blocks = model.value
    for pdf in batches:
        parts = []
        for corpus, grp in pdf.groupby("corpus", sort=False):
            x = np.zeros((len(grp), 2))
            if corpus in blocks:
                buckets, d, offset = blocks[corpus]
                lens, idx, vals = unpack(grp)
                if len(idx):
                    contrib = d[np.searchsorted(buckets, idx)] * vals[:, None]
                    x[lens > 0] = np.add.reduceat(contrib, _starts(lens), axis=0)
                x -= offset
            parts.append(pd.DataFrame({"corpus": corpus, "doc_id": grp["doc_id"].to_numpy(),
                                       "X1": x[:, 0], "X2": x[:, 1]}))
        if parts:
            yield pd.concat(parts, ignore_index=True)


def nearest_rows(batches, model):
    """Nearest centre of every document of its own corpus, with the squared distance.

    ``model.value`` maps a corpus to ``(buckets, C, c2, support, ids)``: the centres as a dense
    (k, buckets) matrix over the buckets any centre uses, each centre's squared norm, its number
    of non-zero entries and its cluster id (ascending). The distance is
    ``sum over the document's entries of (x - c)^2`` plus the centre's mass outside the
    document's entries; that mass is exactly 0 when the document covers the centre's entries, so
    a document identical to a centre is at distance 0. Equal distances go to the smaller index.
    Documents of corpora without centres are dropped.
    """
    import pandas as pd

    centres = model.value
    for pdf in batches:
        parts = []
        for corpus, grp in pdf.groupby("corpus", sort=False):
            if corpus not in centres:
                continue
            buckets, cmat, c2, support, ids = centres[corpus]
            k = cmat.shape[0]
            lens, idx, vals = unpack(grp)
            n = len(grp)
            # Empty documents: the whole centre is outside them.
            d = np.tile(c2, (n, 1))
            if len(idx):
                if len(buckets):
                    pos, found = _lookup(buckets, idx)
                    c = np.where(found[:, None], cmat[:, pos].T, 0.0)
                else:
                    c = np.zeros((len(idx), k))
                nz = lens > 0
                starts = _starts(lens)
                diff = np.add.reduceat((vals[:, None] - c) ** 2, starts, axis=0)
                inside = np.add.reduceat(c * c, starts, axis=0)
                covered = np.add.reduceat((c != 0).astype(np.int64), starts, axis=0)
                outside = np.where(covered >= support[None, :], 0.0,
                                   np.maximum(c2[None, :] - inside, 0.0))
                d[nz] = diff + outside
            best = np.argmin(d, axis=1) if k else np.zeros(n, np.int64)
            parts.append(pd.DataFrame({
                "corpus": corpus,
                "doc_id": grp["doc_id"].to_numpy(),
                "cluster": ids[best].astype(np.int32),
                "distance_sq": d[np.arange(n), best],
            }))
        if parts:
            yield pd.concat(parts, ignore_index=True)


def _is_dense(lens, width):
    return len(lens) * width <= DENSE_NUMBERS * lens.sum()


def _add_members(sums, near, lens, idx, vals):
    """Add every sparse row to the row of ``sums`` that each array in ``near`` names for it."""
    width = sums.shape[1]
    if not _is_dense(lens, width):
        for at in near:
            np.add.at(sums.reshape(-1), np.repeat(at, lens) * width + idx, vals)
        return
    for rows, used, dense in dense_slices(lens, idx, vals, width):
        member = np.zeros((len(dense), len(sums)))
        for at in near:
            member[np.arange(len(dense)), at[rows]] = 1.0
        sums[:, used] += member.T @ dense


def _sq_distances(lens, idx, vals, cmat, c2):
    """Squared distances (rows, k) of sparse rows to the dense centres ``cmat`` (k, dim) with
    squared norms ``c2``, as ``|x|^2 + |c|^2 - 2 x.c`` over the rows' own entries, clamped at 0.
    Rows are taken in slices, so that entries x k never exceeds ``SLICE_NUMBERS`` unless one row does.
    Quickest if the numbers of a bucket lie together, as in ``np.asfortranarray(cmat)``."""
    n = len(lens)
    dots = np.zeros((n, cmat.shape[0]))
    x2 = np.bincount(np.repeat(np.arange(n), lens), weights=vals * vals, minlength=n)
    by_bucket = cmat.T
    ends = np.cumsum(lens)
    first = begin = 0
    if _is_dense(lens, cmat.shape[1]):
        for rows, used, dense in dense_slices(lens, idx, vals, cmat.shape[1]):
            dots[rows] = dense @ by_bucket[used]
        first = n
    while first < n and begin < len(idx):
        last = max(first + 1, int(np.searchsorted(ends, begin + SLICE_NUMBERS // max(1, len(cmat)), side="right")))
        end = ends[last - 1]
        if end > begin:
            products = by_bucket[idx[begin:end]]
            products *= vals[begin:end, None]
            dots[first + np.flatnonzero(lens[first:last])] = np.add.reduceat(products, _starts(lens[first:last]), axis=0)
        first, begin = last, end
    return np.maximum(x2[:, None] + c2 - 2.0 * dots, 0.0)


def _uniform(doc_ids, salt):
    """Repeatable uniform numbers in (0, 1] from document ids and a salt."""
    import zlib

    return np.array([(zlib.crc32(f"{salt}:{d}".encode("utf-8")) + 1) / 4294967296.0
                     for d in doc_ids])


def seeding_stats(batches, model, salt):
    """One k-means|| pass per corpus and batch, against the candidate centres chosen so far.

    ``model.value`` maps a corpus to ``(C, phi, factor)``. With ``phi`` None the batch emits the
    sum of squared distances to the nearest candidate (``key = -1``); otherwise it emits every
    document drawn with probability ``min(1, factor * d^2 / phi)`` (``key = 1``), using a
    repeatable uniform number per document and ``salt``.
    """
    cands = model.value
    norms = {corpus: (cmat * cmat).sum(axis=1) for corpus, (cmat, _, _) in cands.items()}
    for batch in batches:
        out = []
        for corpus, rows, lens, idx, vals in corpus_groups(batch):
            if corpus not in cands:
                continue
            cmat, phi, factor = cands[corpus]
            d = _sq_distances(lens, idx, vals, cmat, norms[corpus]).min(axis=1)
            if phi is None:
                out.append((corpus, -1, float(d.sum()), [], []))
                continue
            if phi <= 0:
                continue
            u = _uniform(rows.column("doc_id").to_pylist(), f"{salt}:{corpus}")
            ends = np.cumsum(lens)
            for r in np.flatnonzero(u < factor * d / phi):
                mine = slice(ends[r] - lens[r], ends[r])
                out.append((corpus, 1, 0.0, idx[mine], vals[mine]))
        if out:
            types = [pa.string(), pa.int32(), pa.float64(), pa.list_(pa.int32()), pa.list_(pa.float64())]
            yield pa.RecordBatch.from_arrays([pa.array(col, t) for col, t in zip(zip(*out), types)],
                                             ["corpus", "key", "s", "indices", "values"])


def nearest_counts(batches, model):
    """Per corpus, how many of the task's documents have each candidate centre as their nearest
    (equal distances go to the smaller index): rows ``corpus, j, n``."""
    cands = model.value
    norms = {corpus: (cmat * cmat).sum(axis=1) for corpus, cmat in cands.items()}
    counts = {}
    for batch in batches:
        for corpus, _, lens, idx, vals in corpus_groups(batch):
            if corpus not in cands:
                continue
            near = np.argmin(_sq_distances(lens, idx, vals, cands[corpus], norms[corpus]), axis=1)
            counts[corpus] = counts.get(corpus, 0) + np.bincount(near, minlength=len(cands[corpus]))
    for corpus, n in counts.items():
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(corpus, len(n)), pa.array(np.arange(len(n), dtype=np.int32)), pa.array(n.astype(np.int64))],
            ["corpus", "j", "n"])


def lloyd_sums(batches, model, costs_only=False):
    """One Lloyd step for many fits at once: every document joins its nearest centre in each fit
    of its corpus, and the task emits per ``(corpus, k, cluster)`` the member count (``d = -1``),
    the members' squared distances (``d = -2``) and, unless ``costs_only``, the members' coordinate
    sums (``d >= 0``).

    ``model.value`` maps a corpus to ``(fits, C)``: the dense centres of all its fits as the rows of ``C``
    and ``k, first row, end`` of each fit. Equal distances go to the smaller cluster index.
    """
    fits = model.value
    norms = {corpus: (cmat * cmat).sum(axis=1) for corpus, (_, cmat) in fits.items()}
    by_bucket = {corpus: np.asfortranarray(cmat) for corpus, (_, cmat) in fits.items()}
    totals = {}
    for batch in batches:
        for corpus, _, lens, idx, vals in corpus_groups(batch):
            if corpus not in fits:
                continue
            parts, cmat = fits[corpus]
            if corpus not in totals:
                totals[corpus] = (np.zeros(len(cmat)), np.zeros(len(cmat)), None if costs_only else np.zeros_like(cmat))
            counts, costs, sums = totals[corpus]
            d = _sq_distances(lens, idx, vals, by_bucket[corpus], norms[corpus])
            near = [first + np.argmin(d[:, first:end], axis=1) for _, first, end in parts]
            for at in near:
                counts += np.bincount(at, minlength=len(cmat))
                costs += np.bincount(at, weights=d[np.arange(len(lens)), at], minlength=len(cmat))
            if sums is not None:
                _add_members(sums, near, lens, idx, vals)
    for corpus, (counts, costs, sums) in totals.items():
        for k, first, end in fits[corpus][0]:
            mine, ids = slice(first, end), np.arange(end - first)
            j, d = np.nonzero(sums[mine]) if sums is not None else (ids[:0], ids[:0])
            found = sums[mine][j, d] if sums is not None else counts[:0]
            j, d = np.concatenate([ids, ids, j]), np.concatenate([np.full(len(ids), -1), np.full(len(ids), -2), d])
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(corpus, len(j)), pa.array(np.full(len(j), k, np.int32)), pa.array(j.astype(np.int32)),
                 pa.array(d.astype(np.int32)), pa.array(np.concatenate([counts[mine], costs[mine], found]))],
                ["corpus", "k", "j", "d", "s"])


# Tasks run these kernels from their pickled code, so executors need numpy and pandas but not this
# package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
