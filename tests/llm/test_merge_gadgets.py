"""The compiled merges against plain merging, with random rules made up here."""

import random

from callscore.llm.merge_gadgets import GadgetAutomaton


def merged(word: str, merges: list[tuple[str, str]]) -> list[str]:
    """Applies the merge of the lowest rank, leftmost first, until none is left."""
    parts, ranks = list(word), {merge: rank for rank, merge in reversed(list(enumerate(merges)))}
    while found := [(ranks[pair], at) for at, pair in enumerate(zip(parts, parts[1:])) if pair in ranks]:
        _, at = min(found)
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


def rules(pick: random.Random, signs: str, size: int) -> list[tuple[str, str]]:
    """Merges of tokens that signs and earlier merges make; some halves never meet, and some tokens have two rules."""
    tokens, merges = list(signs), []
    for _ in range(size):
        pair = pick.choice(tokens), pick.choice(tokens)
        if pair not in merges and len("".join(pair)) <= 9:
            merges.append(pair)
            tokens.append("".join(pair))
    return merges


def learnt(words: list[str], size: int) -> list[tuple[str, str]]:
    """Merges of the most frequent pairs, as trained tokenizers have them."""
    merges: list[tuple[str, str]] = []
    for _ in range(size):
        parts = [merged(word, merges) for word in words]
        pairs = [pair for own in parts for pair in zip(own, own[1:])]
        if not pairs:
            break
        merges.append(max(sorted(set(pairs)), key=pairs.count))
    return merges


def test_encoding_equals_plain_merging():
    for seed in range(60):
        pick = random.Random(seed)
        signs = "ab" if seed % 2 else "abcd"
        words = ["".join(pick.choices(signs, k=pick.randint(0, 14))) for _ in range(60)]
        merges = learnt(words[:20], 25)
        automaton = GadgetAutomaton(signs, merges)
        for word in [*words, "a" * 40, "ab" * 20]:
            assert [automaton.tokens[token] for token in automaton.encode(word)] == merged(word, merges), (merges, word)


def test_merges_whose_halves_never_meet_change_nothing():
    for seed in range(200):
        pick = random.Random(seed)
        merges = rules(pick, "abc", 12)
        # Plain merging tells which rules ever apply: those that make their own token from its signs.
        live = [merge for rank, merge in enumerate(merges) if merged("".join(merge), merges[:rank]) == list(merge)]
        automaton = GadgetAutomaton("abc", merges)
        for _ in range(40):
            word = "".join(pick.choices("abc", k=pick.randint(0, 12)))
            assert [automaton.tokens[token] for token in automaton.encode(word)] == merged(word, live), (merges, word)
