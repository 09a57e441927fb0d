"""Brute-force Python reference implementations of logic that SQL cannot express."""

import codecs
import io
import zipfile
from collections import defaultdict
from fnmatch import fnmatchcase

import numpy as np

PATTERNS = {"empresas": "*EMPRE*CSV", "socios": "*SOCIO*CSV"}
WIDTHS = {"empresas": 6, "socios": 5}


def matches(path: str, entity: str) -> bool:
    return fnmatchcase(path.split("/")[-1], PATTERNS[entity])


def entity_of(path: str) -> str | None:
    return next((entity for entity in PATTERNS if matches(path, entity)), None)


def unzip(content: bytes) -> dict[str, bytes] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return {
            e.filename: archive.read(e) for e in archive.infolist() if not e.is_dir()
        }
    except zipfile.BadZipFile:
        return None


def lines(content: bytes) -> list[str]:
    without_bom = content.removeprefix(codecs.BOM_UTF8)
    return [line.decode("latin-1") for line in without_bom.splitlines() if line.strip()]


def split_fields(text: str, stop: str = "") -> tuple[list[str], str]:
    """Return the raw fields up to the first unquoted ``stop`` character, and the remaining text."""
    fields, in_quotes = [""], False
    for position, character in enumerate(text):
        if character == stop and not in_quotes:
            return fields, text[position + 1 :]
        if character == ";" and not in_quotes:
            fields.append("")
            continue
        fields[-1] += character
        in_quotes ^= character == '"' and fields[-1].startswith('"')
    return fields, ""


def fit(fields: list[str], width: int) -> tuple:
    return tuple(field or None for field in (fields + [""] * width)[:width])


def lenient_record(line: str, width: int) -> tuple:
    def unquote(field: str) -> str:
        unquoted = field[1:].removesuffix('"')
        return unquoted if field.startswith('"') and '"' not in unquoted else field

    return fit([unquote(field) for field in split_fields(line)[0]], width)


def standard_records(content: bytes, width: int) -> list[tuple]:
    def unquote(field: str) -> str:
        return field[1:-1].replace('""', '"') if field.startswith('"') else field

    records, remaining = [], content.decode("latin-1")
    while remaining:
        fields, remaining = split_fields(remaining, stop="\n")
        fields[-1] = fields[-1].removesuffix("\r")
        if fields != [""]:
            records.append(fit([unquote(field) for field in fields], width))
    return records


def shortest_distances(edges, start) -> dict:
    """Return the hop count from ``start`` to each reachable node, using breadth-first search."""
    successors = defaultdict(list)
    for source, target in edges:
        successors[source].append(target)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for successor in successors[node]:
            if successor not in distances:
                distances[successor] = distances[node] + 1
                queue.append(successor)
    return distances


def connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        larger |= smaller
        component_by_node.update(dict.fromkeys(smaller, larger))
    return component_by_node


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def page_rank(edges) -> dict:
    """Compute exact PageRank scores by solving the linear system."""
    index = {
        node: n for n, node in enumerate({node for edge in edges for node in edge})
    }
    transition = np.zeros((len(index), len(index)))
    for source, target in edges:
        transition[index[target], index[source]] = 1
    transition *= 0.85 / np.maximum(transition.sum(axis=0), 1)
    return dict(
        zip(
            index,
            np.linalg.solve(np.eye(len(index)) - transition, np.full(len(index), 0.15)),
        )
    )
