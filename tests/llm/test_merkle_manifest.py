"""Digests, proofs and checks against a plain tree in Python."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

from quarry.llm.merkle_manifest import document_manifest

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and for each node its (left, right) siblings on the way up."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, places):
            run = at // 16 * 16
            path.append(("".join(nodes[run:at]), "".join(nodes[at + 1:run + 16])))
        places = [at // 16 for at in places]
        nodes = [h("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def expected(docs: list[tuple]) -> list[tuple]:
    sources = defaultdict(list)
    for row in docs:
        sources[row[1]].append(row)
    names = sorted(sources, key=lambda s: b"" if s is None else b"1" + s.encode())
    for rows in sources.values():
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
    trees = {s: tree([leaf(r) for r in rows]) for s, rows in sources.items()}
    root, tops = tree([trees[s][0] for s in names])
    out = []
    for s, top in zip(names, tops):
        subroot, paths = trees[s]
        for row, path in zip(sources[s], paths):
            changed = row[0] is not None and crc32(str(row[0]).encode()) % 5 == 0 and row[4] is not None
            node = leaf((*row[:4], row[4].translate(LOWER))) if changed else leaf(row)
            for left, right in path + top:
                node = h(left + node + right)
            out.append((row[0], leaf(row), subroot, root, h("".join(a + b for a, b in path + top)), node, node == root))
    return sorted(out, key=repr)


def run(spark, folder: str, docs: list[tuple]) -> list[tuple]:
    # Two more columns, with names that the job uses itself.
    df = spark.createDataFrame([(*d, "t", 1) for d in docs], "doc_id long, source string, lang string, n_chars int, text string, tree string, at int")
    df.repartition(5).write.parquet(f"{folder}/documents.parquet")
    return sorted((tuple(r) for r in document_manifest(spark, folder).collect()), key=repr)


def test_manifest_equals_a_plain_tree(spark, tmp_path):
    docs = [(7 * i, "hot", "en", i, f"Text {i}") for i in range(4500)]               # three rounds of blocks
    for source, n in (("a", 1), ("b", 2), ("B", 16), ("é", 17), ("c", 256), ("d", 257), ("", 3), (None, 33)):
        docs += [(i * 3, source, None if i % 2 else "de", None, ["ÄB c", "", None][i % 3]) for i in range(n)]
    docs += [(None, "b", None, None, None), (None, "b", "x", 1, "A")] + [(5, "b", "en", 2, "SAME")] * 3 + [(9, f"s{i}", "en", 1, "One") for i in range(20)]
    assert run(spark, str(tmp_path), docs) == expected(docs)


def test_single_and_no_documents(spark, tmp_path):
    one = [(1, "a", "en", 1, "x")]
    assert run(spark, f"{tmp_path}/one", one) == expected(one)
    assert run(spark, f"{tmp_path}/none", []) == []
