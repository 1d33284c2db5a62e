"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
NAN, INF = float("nan"), float("inf")
# Names that collide with the operators' internal columns, and names that need quoting.
CLASHING_COLUMNS = (
    "size node digest item row key _key _spans _share _shares _range start position unit "
    "weight tokens id vector copies block component_id first last"
).split()


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random words from a vocabulary large enough that two texts share no 5-gram."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri po we du".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def with_clashing_columns(df):
    """Add ``CLASHING_COLUMNS``, a map column and a column with a dot in its name."""
    extra_exprs = [f"'mine' AS `{name}`" for name in CLASHING_COLUMNS]
    return df.selectExpr("*", *extra_exprs, "map('a', 1) AS tags", "7 AS `a.b`")


def assert_clashing_columns_preserved(row, but=()):
    assert {row[name] for name in CLASHING_COLUMNS if name not in but} == {"mine"}
    assert (row["tags"], row["a.b"]) == ({"a": 1}, 7)


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
