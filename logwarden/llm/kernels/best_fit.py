"""Best-fit-decreasing bin packing of one group of items."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logwarden.llm.kernels.arrays import (
    to_list_array,
    counts_to_offsets,
    run_starts,
    to_struct_array,
)


def best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin it fits. Return the bin IDs and offsets."""
    bins_by_free_space = defaultdict(list)
    # Bit r is set while some bin has exactly r units free, so one shift finds the best fit.
    free_space_mask = 0
    bin_ids, offsets, n_bins = [], [], 0
    for length in lengths:
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return np.array(bin_ids), np.array(offsets)


def pack_group(
    items: pa.Table, capacity: int, close_threshold: int, max_open: int
) -> pa.Table:
    """Pack (group, length, members) rows into bins with the same columns plus ``is_open``.

    ``members`` lists the (item, offset) of each piece in a bin. Bins shorter than
    ``close_threshold`` stay open for the next round, limited to the ``max_open`` emptiest.
    """
    first_item = pc.struct_field(pc.list_element(items["members"], 0), "item")
    items = items.take(np.lexsort((first_item.to_numpy(), -items["length"].to_numpy())))
    bin_ids, offsets = best_fit(items["length"].to_pylist(), capacity)

    order = np.argsort(bin_ids, kind="stable")
    items, starts = items.take(order), run_starts(bin_ids[order])
    counts = pc.list_value_length(items["members"]).to_numpy()
    item, local_offset = (
        f.to_numpy() for f in items["members"].combine_chunks().flatten().flatten()
    )
    members = to_struct_array(
        item=item, offset=local_offset + np.repeat(offsets[order], counts)
    )

    lengths = np.add.reduceat(items["length"].to_numpy(), starts)
    is_open = lengths < close_threshold
    is_open[np.argsort(lengths, kind="stable")[max_open:]] = False
    return pa.table(
        {
            "group": items["group"].take(starts),
            "length": lengths,
            "members": to_list_array(
                counts_to_offsets(np.add.reduceat(counts, starts)), members
            ),
            "is_open": is_open,
        }
    )
