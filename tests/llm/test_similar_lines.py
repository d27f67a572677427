"""Groups of similar lines against a comparison of all pairs, on made-up lines."""

from __future__ import annotations

import random

from tidewatch.llm.similar_lines import SHINGLE, repeated_lines


def runs(line: str) -> set[str]:
    return {line[i : i + SHINGLE] for i in range(max(1, len(line) - SHINGLE + 1))}


def test_nearly_all_similar_lines_are_found_and_no_others(spark):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 9))) for _ in range(400)]
    lines = [" ".join(draw.choices(words, k=draw.choice([1, 6, 12, 30]))) for _ in range(300)]
    for line in lines[:200]:
        changed = list(line)
        for _ in range(draw.choice([1, 1, 2, 4])):
            changed[draw.randrange(len(changed))] = draw.choice("0123456789")
        lines.append("".join(changed))
    texts = ["\n".join(lines[i::40]) for i in range(40)] + [None, "", " \n\n"]
    found = repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(found) == len(lines)
    group = {texts[r.doc_id].split("\n")[r.line]: (r.keep_id, r.keep_line) for r in found}
    sets = {line: runs(line) for line in lines}
    distinct = list(sets)
    parent = {line: line for line in distinct}

    def root(line):
        while parent[line] != line:
            line = parent[line]
        return line

    pairs = []
    for i, a in enumerate(distinct):
        for b in distinct[:i]:
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                pairs.append((a, b))
                parent[root(a)] = root(b)
    assert len(pairs) > 80
    assert sum(group[a] == group[b] for a, b in pairs) >= 0.99 * len(pairs)
    assert all(root(a) == root(b) for i, a in enumerate(distinct) for b in distinct[:i] if group[a] == group[b])
