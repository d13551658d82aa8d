import hashlib
import itertools

import pytest

from landloom.llm import merkle
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_same_rows, frame, plain

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row):
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(nodes):
    """Return the Merkle root and each node's proof, as one ``(slot, siblings)`` pair per level."""
    proofs = [[] for _ in nodes]
    positions = list(range(len(nodes)))
    while len(nodes) > 1:
        groups = [nodes[start : start + 16] for start in range(0, len(nodes), 16)]
        for n, position in enumerate(positions):
            positions[n], slot = divmod(position, 16)
            proofs[n].append(
                (
                    slot,
                    "".join(
                        groups[positions[n]][:slot] + groups[positions[n]][slot + 1 :]
                    ),
                )
            )
        nodes = [sha256_hex(*group) for group in groups]
    return nodes[0], proofs


def compute_root_from_proof(digest, proof):
    for slot, siblings in proof:
        digest = sha256_hex(siblings[: 64 * slot], digest, siblings[64 * slot :])
    return digest


def build_reference_manifest(rows):
    """Return the root hash and a ``(row, leaf, subroot, proof)`` entry for each row."""

    def sort_key(row):
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0],
            compute_leaf_hash(row),
        )

    source_groups = [
        list(group)
        for _, group in itertools.groupby(sorted(rows, key=sort_key), lambda r: r[1])
    ]
    trees = [
        build_merkle_tree([compute_leaf_hash(row) for row in group])
        for group in source_groups
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees])
    return root, [
        (row, compute_leaf_hash(row), subroot, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, trees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def create_documents_df(spark, rows):
    return with_conflicting_columns(frame(spark, SCHEMA, rows).repartition(3))


def make_skewed_corpus():
    sizes = {None: 2, "": 1, "Z": 16, "a": 17, "￿": 257, "🙂": 256}
    sizes |= {f"s{n}": n for n in range(1, 12)}
    rows = [
        (7 * n - 50, source, "en", n, f"Text {n}")
        for source in sizes
        for n in range(sizes[source])
    ]
    rows += [
        (n % 3 or None, "s1", None, None, text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [
        *rows,
        *[(1, "s2", "de", 0, "copy")] * 40,
        (9, "s3", "en", 1, "long " * 2_000_000),
    ]


@pytest.mark.parametrize(
    "rows", [make_skewed_corpus(), [(1, "a", None, 3, "one")]], ids=["many", "one"]
)
def test_trees_and_proofs_match_reference(spark, rows, monkeypatch):
    monkeypatch.setattr(merkle, "_STRETCH", 50)
    root, entries = build_reference_manifest(rows)
    manifest = merkle.build_manifest(create_documents_df(spark, rows))
    assert manifest.root == root
    expected = [
        (*row[:2], leaf, subroot, proof, leaf, root, True)
        for row, leaf, subroot, proof in entries
    ]
    assert_same_rows(
        merkle.verify(manifest, create_documents_df(spark, rows[::-1])), expected
    )


def test_stored_manifest_detects_changed_missing_and_added_rows(spark, tmp_path):
    rows = [(n or None, f"s{n % 2}", "en", 1, f"Text {n}") for n in range(40)]
    merkle.write_manifest(
        merkle.build_manifest(create_documents_df(spark, rows)), str(tmp_path)
    )
    # Simulate tampering: a changed text, a null text, a changed source, and two extra rows.
    tampered = [(*rows[0][:4], "other"), (*rows[1][:4], None), (2, "s1", *rows[2][2:])]
    added = [(99, "s0", "en", 1, "new"), (*rows[4][:4], "second")]
    tampered_df = create_documents_df(spark, [*tampered, *rows[4:], *added, *added])
    result = merkle.verify(
        merkle.read_manifest(spark, str(tmp_path)), tampered_df
    ).toArrow()

    proofs = {row: proof for row, *_, proof in build_reference_manifest(rows)[1]}
    expected_failures = [
        (
            r[0],
            compute_leaf_hash(r),
            compute_root_from_proof(compute_leaf_hash(new), proofs[r]),
        )
        for r, new in zip(rows, tampered)
    ]
    expected_failures += [
        (3, compute_leaf_hash(rows[3]), None),
        (99, None, None),
        (4, None, None),
    ]
    actual = plain(result.select(["doc_id", "leaf", "folded_root", "verified"]))
    assert_same_rows([row[:3] for row in actual if not row[3]], expected_failures)
    assert len(actual) == 42


def test_incremental_update_matches_full_rebuild(spark):
    rows = [(n or None, f"s{n % 2}", "en", 1, f"Text {n}") for n in range(32)]
    manifest = merkle.build_manifest(
        create_documents_df(spark, [*rows, rows[3], (50, "lone", "en", 1, "")])
    )
    edited = [(*rows[0][:4], "other"), (1, None, *rows[1][2:])]
    added = [(-n, "s0", None, None, None) for n in (1, 2, 2)]
    removed_df = frame(spark, "doc_id long", zip([2, 3, 3, 50, 999]))
    updated = merkle.update_manifest(
        manifest, create_documents_df(spark, [*edited, *added]), removed_df
    )
    assert updated.root == build_reference_manifest([*edited, *rows[4:], *added])[0]
    assert (
        merkle.update_manifest(updated, create_documents_df(spark, [])).root
        == updated.root
    )


def test_parent_node_rehashes_with_child_replaced_at_any_slot():
    children = [sha256_hex(str(n)) for n in range(16)]
    replacement = sha256_hex("other")
    parent = merkle.ParentNode("".join(children))
    for slot in (15, 0, 7, 7):
        expected = sha256_hex(*children[:slot], replacement, *children[slot + 1 :])
        assert parent.digest_with(slot, replacement) == expected


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark):
    manifest = merkle.build_manifest(create_documents_df(spark, []))
    assert manifest.root is None
    result_df = merkle.verify(
        manifest, create_documents_df(spark, [(1, "a", "en", 1, "x")])
    )
    assert plain(result_df["doc_id", "leaf", "verified"]) == ((1, None, False),)
