"""Aggregation of item values over one block of complete baskets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def pooled(baskets: pa.Table, values: pa.Table) -> pa.Table:
    """For each `item` in `values`, sum the total `value` of the baskets containing it as `pooled`."""
    items = baskets["items"].combine_chunks()
    item_indices = pc.index_in(
        items.flatten(), value_set=values["item"].combine_chunks()
    )
    basket_indices = (
        items.value_parent_indices().filter(item_indices.is_valid()).to_numpy()
    )
    item_indices = item_indices.drop_null().to_numpy()
    basket_totals = np.bincount(
        basket_indices, values["value"].to_numpy()[item_indices]
    )
    item_totals = np.bincount(
        item_indices, basket_totals[basket_indices], minlength=len(values)
    )
    return pa.table(
        {"item": values["item"], "pooled": pa.array(item_totals, pa.float64())}
    )
