"""Pure Python reference implementations for results that cannot be expressed in SQL."""

from collections import Counter


def count_relationalized_columns(records) -> dict[tuple[str, str], tuple[int, int]]:
    """Return (row count, non-null count) per populated (table, column) of relationalized JSON."""
    row_counts, non_null_counts = Counter(), Counter()

    def collect_columns(name, value):
        if isinstance(value, dict):
            return {
                n
                for key, item in value.items()
                for n in collect_columns(f"{name}.{key}", item)
            }
        if isinstance(value, list):
            for element in value:
                add_row(f"root_{name}", {f"{name}.val": element})
        return set() if value is None else {name}

    def add_row(table, fields):
        row_counts[table] += 1
        columns = {
            name
            for key, value in fields.items()
            for name in collect_columns(key, value)
        }
        non_null_counts.update((table, name) for name in columns)

    for record in records:
        add_row("root", record)
    return {key: (row_counts[key[0]], count) for key, count in non_null_counts.items()}


def find_connected_components(pairs) -> dict:
    """Map each node that shares a token with another to its component's minimum node and size."""
    components = []
    for token in {token for _, token in pairs}:
        nodes = {node for node, node_token in pairs if node_token == token}
        overlapping = [c for c in components if c & nodes]
        components = [c for c in components if not c & nodes] + [
            nodes.union(*overlapping)
        ]
    return {node: (min(c), len(c)) for c in components if len(c) > 1 for node in c}
