"""Co-occurrence counting within one cell of the item grid.

Each row of a cell records that all of its `own` items co-occur with all of its sorted `other`
items in `weight` baskets.

An item's widest rows are probed instead of expanded: a pair that shares k baskets must also
co-occur outside any k - 1 of them (the prefix filter of Chaudhuri, Ganti and Kaushik, ICDE 2006).
Processing a basket that contains the whole catalogue therefore costs little more than reading it.
"""

import numpy as np
import pyarrow as pa


class _Cell:
    """A grid cell with local item indices, so an (item or row, partner) pair packs into one key."""

    def __init__(self, table: pa.Table):
        own = table["own"].combine_chunks()
        other = table["other"].combine_chunks()
        self.item_ids, items = np.unique(own.flatten().to_numpy(), return_inverse=True)
        self.partner_ids, partners = np.unique(
            other.flatten().to_numpy(), return_inverse=True
        )
        self.widths = other.value_lengths().to_numpy()
        self._lists = pa.LargeListArray.from_arrays(
            np.append(0, self.widths.cumsum()), partners
        )
        self._held = self._code(other.value_parent_indices().to_numpy(), partners)
        # One entry per (`own` item, row), sorted by item and then by descending row width.
        rows = own.value_parent_indices().to_numpy()
        order = np.lexsort((-self.widths[rows], items))
        self.items, self.rows = items[order], rows[order]
        self.starts = self.items.searchsorted(np.arange(len(self.item_ids)))

    def expand(self, entry_mask: np.ndarray) -> np.ndarray:
        """Return packed keys pairing each selected entry's item with every partner in its row."""
        rows = self.rows[entry_mask]
        partners = self._lists.take(rows).flatten().to_numpy()
        return self._code(self.items[entry_mask].repeat(self.widths[rows]), partners)

    def holds(self, rows: np.ndarray, partners: np.ndarray) -> np.ndarray:
        keys = self._code(rows, partners)
        return self._held.take(self._held.searchsorted(keys), mode="clip") == keys

    @staticmethod
    def decode(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return keys >> 32, keys & 0xFFFFFFFF

    @staticmethod
    def _code(indices: np.ndarray, partners: np.ndarray) -> np.ndarray:
        return indices << 32 | partners


def frequent_pairs(table: pa.Table, min_support: int) -> pa.Table:
    """Return the cell's pairs `a` < `b` whose `shared` basket count is at least `min_support`.

    A cell on the grid's diagonal contains each pair in both orders but returns it only once.
    """
    cell = _Cell(table)
    weights = table["weight"].to_numpy()[cell.rows]
    cumulative_weights = weights.cumsum()
    is_probed = (
        cumulative_weights - (cumulative_weights - weights)[cell.starts[cell.items]]
        < min_support
    )
    keys, support = np.unique(cell.expand(~is_probed), return_counts=True)
    has_extra_weight = ~is_probed & (weights > 1)
    extra_weights = (weights[has_extra_weight] - 1).repeat(
        cell.widths[cell.rows[has_extra_weight]]
    )
    np.add.at(support, keys.searchsorted(cell.expand(has_extra_weight)), extra_weights)

    items, partners = cell.decode(keys)
    probe_counts = np.bincount(cell.items[is_probed], minlength=len(cell.item_ids))
    for probe_index in range(probe_counts.max()):
        pairs = np.flatnonzero(probe_counts[items] > probe_index)
        entries = cell.starts[items[pairs]] + probe_index
        support[pairs] += weights[entries] * cell.holds(
            cell.rows[entries], partners[pairs]
        )

    is_frequent = support >= min_support
    a = cell.item_ids[items[is_frequent]]
    b = cell.partner_ids[partners[is_frequent]]
    result = pa.table(
        {"a": np.minimum(a, b), "b": np.maximum(a, b), "shared": support[is_frequent]}
    )
    return result.filter(a < b) if table["x"][0] == table["y"][0] else result


def item_reach(table: pa.Table) -> pa.Table:
    """Return each `own` item's `reach`: its count of distinct co-occurring items, including itself."""
    cell = _Cell(table)
    widest_rows = cell.rows[cell.starts]
    keys = np.sort(cell.expand(cell.rows != widest_rows[cell.items]))
    items, partners = cell.decode(keys[np.diff(keys, prepend=-1) != 0])
    extra_counts = np.bincount(
        items[~cell.holds(widest_rows[items], partners)], minlength=len(widest_rows)
    )
    return pa.table(
        {"item": cell.item_ids, "reach": cell.widths[widest_rows] + extra_counts}
    )
