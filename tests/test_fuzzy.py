import itertools

from monutally.operators.fuzzy import one_edit_pairs


def levenshtein(a: str, b: str) -> int:
    previous = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        current = [i]
        for j, cb in enumerate(b, 1):
            current.append(min(previous[j] + 1, current[j - 1] + 1, previous[j - 1] + (ca != cb)))
        previous = current
    return previous[-1]


def test_one_edit_pairs_equal_brute_force(spark):
    # Made-up place names with apostrophe variants, repeats and multi-byte letters.
    names = ["Зоря", "Зоря1", "Зор", "Зіря", "Кам'янка", "Кам’янка", "Камянка", "", "a", "ab", "ba", "Зоря"]
    left = [("g1", n) for n in names] + [("g2", "Зоря")]
    right = [("g1", n, f"k{i}") for i, n in enumerate(names)] + [("g2", "Зоря"), ("g3", "Зорі")]
    left_df = spark.createDataFrame(left, "grp string, cleaned string")
    right_df = spark.createDataFrame([(g, n, k) for g, n, k in right[:-2]] + [("g2", "Зорі", "z"), ("g3", "Зорі", "y")],
                                     "grp string, candidate string, key string")
    got = {tuple(r) for r in one_edit_pairs(left_df, right_df, "grp", "cleaned", "candidate").collect()}
    expected = set()
    for (lg, ln), (rg, rn, rk) in itertools.product(set(left), [r for r in right[:-2]] + [("g2", "Зорі", "z"), ("g3", "Зорі", "y")]):
        if lg == rg and levenshtein(ln, rn) == 1:
            expected.add((lg, ln, rn, rk))
    assert got == expected
    assert ("g1", "Кам'янка", "Кам’янка", "k5") in got
