"""Near-duplicate vectors by cosine, found with navigable small-world graphs.

Vectors are compared only within their group (a label). Equal vectors are one node; each group is
dealt by hash to shards of bounded size. Every shard is indexed by a hierarchical navigable
small-world graph, and every vector of the group searches every shard. Searches run with beams
that widen until an audit, which compares a sample of queries with an exhaustive comparison, finds the
wanted share of links, and of nearest vectors where a query has no links in the shard. Links are then verified in double precision, counted, and joined to
components.

Vectors that are null, zero, or hold null or non-finite values, and those without a group, link
with nothing and are components of their own. Rows with equal ids are separate vectors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geosieve.llm.components import components
from geosieve.llm.rows import unwrapped
from geosieve.llm.simhash import joined
from geosieve.session import checkpoint_root


@dataclass(frozen=True)
class Search:
    similarity: float = 0.98
    shard_vectors: int = 16384  # vectors of one graph
    query_vectors: int = 131072  # vectors that search a graph in one task
    neighbours: int = 12  # links of a node per layer
    build_beam: int = 32
    beam: int = 32  # at first; doubled until the audit passes or it is the widest
    widest_beam: int = 32  # beyond it, comparing with every vector is cheaper
    recall: float = 0.98  # share of an audit's links and nearest vectors that a search must find
    audited: int = 128  # queries of an audit


class Graph:
    """A hierarchical navigable small-world graph over unit vectors, searched for many queries at once."""

    def __init__(self, vectors: np.ndarray, search: Search) -> None:
        self.vectors, self.search = vectors.astype("f4"), search
        count, rng = len(vectors), np.random.default_rng(7)
        # Each layer holds about a neighbours-th of the one below; the top one is small enough to scan.
        rank = rng.permutation(count)
        self.layers: list[tuple[np.ndarray, np.ndarray]] = []  # members, and their links (-1: none) as places in vectors
        size = count
        sizes = [size]
        while size > 4 * search.neighbours:
            size = -(-size // search.neighbours)
            sizes.append(size)
        self.top = np.flatnonzero(rank < sizes[-1])
        self.links = [np.full((count, 2 * search.neighbours), -1, "i4") for _ in sizes[:-1]]
        order = np.argsort(rank)
        # Nodes of upper layers come first, in growing batches that search the graph built so far.
        done = sizes[-1]
        self._connect(order[:done], order[:done], range(len(self.links)))
        while done < count:
            batch = order[done : min(count, 2 * done)]
            layers = [k for k, size in enumerate(sizes[:-1]) if size > done]
            near = self.find(search.build_beam, self.vectors[batch])[0]
            for k in layers:
                mine = batch[: max(0, sizes[k] - done)]
                self._connect(mine, np.hstack([near[: len(mine)], self._among(mine)]), [k])
            done += len(batch)

    def _among(self, batch: np.ndarray) -> np.ndarray:
        """The nearest other members of a batch, which isn't in the graph yet."""
        keep = min(self.search.neighbours, len(batch))
        found = np.full((len(batch), keep), -1, "i4")
        for start in range(0, len(batch), 1024):
            likeness = self.vectors[batch[start : start + 1024]] @ self.vectors[batch].T
            found[start : start + 1024] = batch[np.argpartition(-likeness, keep - 1, axis=1)[:, :keep]]
        return found

    def _connect(self, nodes: np.ndarray, near: np.ndarray, layers: range | list[int]) -> None:
        """Link each node to diverse near ones, and back."""
        if near.ndim == 1:
            near = np.broadcast_to(near, (len(nodes), len(near)))
        if not len(nodes) or not len(layers):
            return
        chosen = self._diverse(nodes, near)
        for k in layers:
            links, half = self.links[k], self.search.neighbours
            links[nodes, :half] = chosen
            back, front = chosen.ravel(), np.repeat(nodes, chosen.shape[1])
            back, front = back[back >= 0], front[back >= 0]
            order = np.argsort(back, kind="stable")
            back, front = back[order], front[order]
            nth = np.arange(len(back)) - np.searchsorted(back, back)
            # Links back replace older ones in turn, so that new nodes can always be reached.
            links[back, half + (nth + (links[back, half:] >= 0).sum(axis=1)) % half] = front

    def _diverse(self, nodes: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Up to ``neighbours`` of the candidates, each nearer to the node than to those chosen before."""
        likeness = np.einsum("nd,nkd->nk", self.vectors[nodes], self.vectors[near])
        likeness[(near < 0) | (near == nodes[:, None])] = -2
        order = np.argsort(-likeness, axis=1)
        near, likeness = np.take_along_axis(near, order, 1), np.take_along_axis(likeness, order, 1)
        chosen = np.full((len(nodes), self.search.neighbours), -1, "i4")
        filled, rows = np.zeros(len(nodes), int), np.arange(len(nodes))
        closest = np.full(near.shape, -2.0, "f4")  # to any chosen one
        for k in range(near.shape[1]):
            take = (likeness[:, k] > -2) & (closest[:, k] < likeness[:, k]) & (filled < chosen.shape[1])
            if take.any():
                chosen[rows[take], filled[take]] = near[take, k]
                filled[take] += 1
                closest[take] = np.maximum(closest[take], np.einsum("nkd,nd->nk", self.vectors[near[take]], self.vectors[near[take, k]]))
        return chosen

    def find(self, beam: int, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Near vectors of each query (places and cosines, best first; -1: none)."""
        likeness = queries @ self.vectors[self.top].T
        keep = min(beam, len(self.top))
        best = np.argsort(-likeness, axis=1)[:, :keep]
        places, scores = self.top[best].astype("i4"), np.take_along_axis(likeness, best, 1)
        for k in reversed(range(len(self.links))):
            places, scores = self._descend(self.links[k], places, scores, queries, beam if k == 0 else min(beam, 8))
        return places, scores

    def _descend(self, links: np.ndarray, places: np.ndarray, scores: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Follow links from the best places that weren't looked at, until a beam holds none."""
        width = min(beam, max(4, beam // 8))  # places that are expanded at once
        seen = np.zeros(places.shape, bool)
        active = np.arange(len(queries))
        final_places, final_scores = np.full((len(queries), beam), -1, "i4"), np.full((len(queries), beam), -2.0, "f4")
        # Equal scores at a beam's end could take turns for ever, so steps are bounded.
        for left in reversed(range(4 * beam)):
            open_scores = np.where(seen | (places < 0), -2, scores)
            pick = np.argsort(-open_scores, axis=1)[:, :width]
            going = np.take_along_axis(open_scores, pick, 1) > -2
            more = going.any(axis=1) & (left > 0)
            ended = active[~more]
            final_places[ended, : places.shape[1]], final_scores[ended, : places.shape[1]] = places[~more][:, :beam], scores[~more][:, :beam]
            active, places, scores, seen, pick, going = active[more], places[more], scores[more], seen[more], pick[more], going[more]
            if not len(active):
                break
            np.put_along_axis(seen, pick, np.take_along_axis(seen, pick, 1) | going, 1)
            step = np.where(going, np.take_along_axis(places, pick, 1), -1)
            new = np.where(step[:, :, None] >= 0, links[step], -1).reshape(len(active), -1)
            cosines = np.einsum("nd,nkd->nk", queries[active], self.vectors[new])
            places, scores = np.hstack([places, new]), np.hstack([scores, np.where(new < 0, -2, cosines)]).astype("f4")
            seen = np.hstack([seen, np.zeros(new.shape, bool)])
            # Of places met twice only the one that was looked at stays.
            order = np.lexsort((~seen, places), axis=1)
            places, scores, seen = (np.take_along_axis(x, order, 1) for x in (places, scores, seen))
            scores[:, 1:][places[:, 1:] == places[:, :-1]] = -2
            order = np.lexsort((~seen, -scores), axis=1)[:, :beam]
            places, scores, seen = (np.take_along_axis(x, order, 1) for x in (places, scores, seen))
            places = np.where(scores > -2, places, -1)
        return final_places, final_scores


def matches(graph: Graph, exact: np.ndarray, queries: np.ndarray, own: np.ndarray, search: Search) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of queries and of the members that have at least the wanted cosine with them.

    ``own`` is each query's place among the members (-1: none). Beams are doubled while the audit
    finds too little. A query whose beam holds nothing but links may have more of them, so it is
    compared with every member, as are all if no beam suffices.
    """
    sample = np.random.default_rng(11).permutation(len(queries))[: search.audited]
    cosines = queries[sample] @ exact.T
    inside = np.flatnonzero(own[sample] >= 0)
    cosines[inside, own[sample[inside]]] = -2  # finding itself proves nothing
    beam = search.beam
    while beam <= search.widest_beam and beam < len(exact):
        if _audited(graph, cosines, queries[sample], beam, search):
            break
        beam *= 2
    rest = np.arange(len(queries))
    if beam <= search.widest_beam and beam < len(exact):
        places, full = _search(graph, exact, queries, beam, search)
        row, column = np.nonzero((places >= 0) & ~full[:, None])
        yield row, places[row, column]
        rest = rest[full]
    for start in range(0, len(rest), 256):
        row, member = np.nonzero(queries[rest[start : start + 256]] @ exact.T >= search.similarity)
        yield rest[start + row], member


def _audited(graph: Graph, cosines: np.ndarray, queries: np.ndarray, beam: int, search: Search) -> bool:
    """Whether a beam finds enough of each query's links, or the nearest member if it has none."""
    places, scores = graph.find(beam, queries.astype("f4"))
    full = ((places >= 0) & (scores >= search.similarity - 1e-4)).all(axis=1)
    # Full queries are compared with every member, so they tell nothing; where they are most, all may be.
    if 2 * full.sum() > len(full):
        return False
    found = np.where(places >= 0, np.take_along_axis(cosines, np.maximum(places, 0), 1), -2)
    links = (cosines >= search.similarity).sum(axis=1)
    nearest = found.max(axis=1) >= cosines.max(axis=1)
    share = np.where(links > 0, (found >= search.similarity).sum(axis=1) / np.maximum(links, 1), nearest)
    return share[~full].mean() >= search.recall


def _search(graph: Graph, exact: np.ndarray, queries: np.ndarray, beam: int, search: Search) -> tuple[np.ndarray, np.ndarray]:
    """Linked members of each query (-1: none), by cosine in double precision, and whether there may be more."""
    found, full = np.full((len(queries), beam), -1, "i4"), np.zeros(len(queries), bool)
    for start in range(0, len(queries), 2048):
        part = slice(start, start + 2048)
        places, scores = graph.find(beam, queries[part].astype("f4"))
        near = (places >= 0) & (scores >= search.similarity - 1e-4)
        full[part] = near.all(axis=1)
        row, column = np.nonzero(near)
        sure = np.einsum("nd,nd->n", queries[start + row], exact[places[row, column]]) >= search.similarity
        found[start + row[sure], column[sure]] = places[row[sure], column[sure]]
    return found, full


def unit(vector: Column) -> Column:
    """The vector as doubles of length one; null if it has no direction or holds null or non-finite values."""
    exact = F.transform(vector, lambda x: x.cast("double"))
    # A value that a lambda reads for every component is bound first, or it would be computed for each.
    bound = lambda value, use: F.transform(F.array(value), use)[0]
    sound = lambda largest: ~F.exists(exact, lambda x: x.isNull() | F.isnan(x)) & (largest > 0) & (largest < float("inf"))
    # Scaled by the largest component, squares neither overflow nor vanish.
    length = lambda largest: largest * F.sqrt(F.aggregate(exact, F.lit(0.0), lambda total, x: total + F.pow(x / largest, F.lit(2))))
    scaled = lambda largest: bound(length(largest), lambda size: F.transform(exact, lambda x: x / size))
    return bound(F.array_max(F.transform(exact, F.abs)), lambda largest: F.when(sound(largest), scaled(largest)))


def links(nodes: DataFrame, search: Search) -> DataFrame:
    """What comparing ``nodes`` (group, node, copies, unit) finds, from every shard.

    Rows hold a node, the vectors it is linked to in the shard (``hits``), and another node of its
    linked set (``root``), which together span all links.
    """
    sizes = nodes.groupBy("group", F.size("unit").alias("width")).count().where("count > 1")
    shards, parts = F.ceil(F.col("count") / search.shard_vectors), F.ceil(F.col("count") / search.query_vectors)
    dealt = nodes.withColumn("width", F.size("unit")).join(sizes.select("group", "width", shards.alias("shards"), parts.alias("parts")), ["group", "width"])
    shard, part = F.pmod(F.xxhash64("node"), "shards"), F.pmod(F.xxhash64("node", F.lit(1)), "parts")
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))
    columns = ["group", "width", "node", "copies", "unit"]
    members = dealt.select(*columns, F.lit(True).alias("member"), shard.alias("shard"), each("parts").alias("part"))
    queries = dealt.select(*columns, F.lit(False).alias("member"), each("shards").alias("shard"), part.alias("part"))

    def compare(table: pa.Table) -> pa.Table:
        member = table["member"].to_numpy()
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        units = table["unit"].combine_chunks().flatten().to_numpy().reshape(len(node), -1)
        places = np.flatnonzero(member)[np.argsort(node[member])]  # the same graph if a task is repeated
        asking = np.flatnonzero(~member)[np.argsort(node[~member])]
        hits, (known, label) = np.zeros(len(asking), "i8"), np.unique(node, return_inverse=True)
        root = np.arange(len(known))
        if len(places) and len(asking):
            exact, at = units[places], np.minimum(np.searchsorted(node[places], node[asking]), len(places) - 1)
            own = np.where(node[places[at]] == node[asking], at, -1)
            for row, column in matches(Graph(exact, search), exact, units[asking], own, search):
                a, b = label[asking[row]], label[places[column]]
                hits += np.bincount(row[a != b], copies[places[column[a != b]]], len(asking)).astype("i8")
                root = joined(root, a, b)
        total = np.zeros(len(known), "i8")
        total[label[asking]] = hits
        linked = (total > 0) | (root != np.arange(len(known)))
        return pa.table({"node": known[linked], "hits": total[linked], "root": known[root[linked]]})

    return members.unionByName(queries).groupBy("group", "width", "shard", "part").applyInArrow(compare, "node bigint, hits bigint, root bigint")


def near_duplicates(vectors: DataFrame, id: str, vector: str, group: str, keep: Sequence[str] = ("*",), search: Search = Search()) -> DataFrame:
    """The columns ``keep`` of ``vectors`` with the near copies of each.

    Adds ``n_links``, the other vectors linked directly, ``component``, the least id reachable by
    links, and ``first``, true for exactly one row of each component, one that has this id.
    """
    checkpoint_root(vectors.sparkSession)
    marked = vectors.select(F.struct(*keep).alias("row"), F.col(id).alias("id"), F.col(group).alias("group"), unit(F.col(vector)).alias("unit"))
    marked = marked.withColumn("key", F.monotonically_increasing_id()).checkpoint()
    comparable = marked.where(F.col("group").isNotNull() & F.col("unit").isNotNull())
    nodes = comparable.groupBy("group", "unit").agg(F.min("key").alias("node"), F.count("*").alias("copies")).checkpoint()
    found = links(nodes, search).checkpoint()
    hits = found.groupBy("node").agg(F.sum("hits").alias("hits"))
    joint = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = nodes.join(hits, "node", "left").join(joint, "node", "left")
    known = known.select("group", "unit", (F.coalesce("hits", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    placed = marked.join(known, ["group", "unit"], "left")
    placed = placed.select("row", "id", "key", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "key").alias("set")).checkpoint()
    names = placed.groupBy("set").agg(F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "key")).alias("name"))
    named = placed.join(names, "set").select("row", "n_links", F.col("name.id").alias("component"), (F.col("key") == F.col("name.key")).alias("first"))
    return unwrapped(named, ["n_links", "component", "first"])
