"""Brute-force reference implementations for logic that is hard to express in SQL."""

from __future__ import annotations

from collections import defaultdict


def components(edges) -> list[list]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(
        sorted(members)
        for node, members in component_by_node.items()
        if node == min(members)
    )


def follow_links(links: dict, node) -> tuple:
    hops = 0
    while node in links:
        node, hops = links[node], hops + 1
    return node, hops


def runs(events, max_events, max_duration) -> list[tuple]:
    """Batch ``(received_at, line_no)`` events by count and duration, and summarize each batch."""
    batches = []
    for event in sorted(events):
        if (
            not batches
            or len(batches[-1]) == max_events
            or event[0] - batches[-1][0][0] > max_duration
        ):
            batches.append([])
        batches[-1].append(event)
    rows = []
    for batch_number, batch in enumerate(batches, 1):
        partial_reason = "end_of_input" if batch_number == len(batches) else "timeout"
        reason = "max_events" if len(batch) == max_events else partial_reason
        rows.append((batch_number, *batch[0], batch[-1][1], len(batch), reason))
    return rows


def frequent_itemsets(order_lines, min_support_count: int) -> dict[tuple, int]:
    """Return support counts of frequent itemsets of size two or more in ``(order, dish)`` rows."""
    orders_by_dish = defaultdict(set)
    for order, dish in order_lines:
        orders_by_dish[dish].add(order)
    support_counts, level = {}, {
        (dish,): orders for dish, orders in orders_by_dish.items()
    }
    while level:
        level = {
            (*dishes, dish): orders & orders_by_dish[dish]
            for dishes, orders in level.items()
            for dish in orders_by_dish
            if dish > dishes[-1]
            and len(orders & orders_by_dish[dish]) >= min_support_count
        }
        support_counts |= {dishes: len(orders) for dishes, orders in level.items()}
    return support_counts
