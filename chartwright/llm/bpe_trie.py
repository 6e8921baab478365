"""Batch byte-pair encoding using a depth-first traversal of a trie of the input words.

Any contiguous run of tokens in a BPE encoding is the encoding of its own text. A prefix's encoding
is therefore determined by its last token: the unique token that ends the prefix and is compatible
with the last token of the preceding text (Berglund and van der Merwe, 2023). The traversal stores
this state for each character on a stack, so a shared prefix is encoded only once.
"""

from collections.abc import Iterable, Mapping, Sequence

_NO_TOKEN = -1
_INFINITE_RANK = float("inf")


class TrieEncoder:
    """BPE encoder equivalent to applying ``merges`` by rank, with runtime linear in trie size."""

    def __init__(self, vocabulary: Mapping[str, int], merges: Iterable[Sequence[str]]):
        self._pair_ranks: dict[tuple[int, int], int] = {}
        # Maps each token to the (rank, left token, right token) of the merge that produces it.
        self._origins: dict[int, tuple[int, int, int]] = {}
        self._lengths: dict[int, int] = {}
        # Maps each token prefix to its id, or to _NO_TOKEN if it is not itself a token.
        self._prefixes: dict[str, int] = {}
        for text, token in vocabulary.items():
            if len(text) == 1:
                self._add_token(text, token, (-1, token, token))
        merge_inputs = set()
        for rank, (left_text, right_text) in enumerate(merges):
            text = left_text + right_text
            left = vocabulary[left_text]
            right = vocabulary[right_text]
            token = vocabulary[text]
            merge_inputs.update((left, right))
            # Skip unreachable merges, whose inputs can never be adjacent.
            if (
                left in self._origins
                and right in self._origins
                and self._stay_apart(left, right)
            ):
                if token in merge_inputs:
                    raise ValueError(f"The token {text!r} is merged before it is made.")
                self._pair_ranks[left, right] = rank
                self._add_token(text, token, (rank, left, right))

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Return the token ids for each distinct, non-empty word."""
        encodings, root = dict.fromkeys(words), {}
        for word in encodings:
            _insert(root, word)
        # Per prefix length: the last token, and the length of the longest suffix that starts a token.
        last_tokens, suffix_lengths = [_NO_TOKEN], [0]
        stack = [(0, edge) for edge in root.values()]
        while stack:
            depth, (prefix, children) = stack.pop()
            del last_tokens[depth + 1 :], suffix_lengths[depth + 1 :]
            self._advance(prefix, last_tokens, suffix_lengths)
            if prefix in encodings:
                encodings[prefix] = self._read_back(last_tokens)
            stack += [(len(prefix), edge) for edge in children.values()]
        return encodings

    def _add_token(self, text: str, token: int, origin: tuple[int, int, int]) -> None:
        self._origins[token], self._lengths[token], self._prefixes[text] = (
            origin,
            len(text),
            token,
        )
        for end in range(1, len(text)):
            self._prefixes.setdefault(text[:end], _NO_TOKEN)

    def _advance(
        self, prefix: str, last_tokens: list[int], suffix_lengths: list[int]
    ) -> None:
        """Extend both state lists in place to cover the remaining characters of ``prefix``."""
        for end in range(len(last_tokens), len(prefix) + 1):
            suffix_length = 0
            for start in range(end - suffix_lengths[-1] - 1, end):
                token = self._prefixes.get(prefix[start:end])
                if token is None:
                    continue
                suffix_length = suffix_length or end - start
                if token == _NO_TOKEN:
                    continue
                if not start or self._stay_apart(last_tokens[start], token):
                    break
            else:
                raise ValueError(
                    f"The vocabulary lacks the character {prefix[end - 1]!r}."
                )
            last_tokens.append(token)
            suffix_lengths.append(suffix_length)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated text of two tokens encodes to those same two tokens.

        Undoes their merges in reverse order and checks whether a merge across the token boundary
        would apply first. Ties in rank go to the leftmost merge.
        """
        origins = self._origins
        pair_ranks = self._pair_ranks
        rank_limit = _INFINITE_RANK
        while pair_ranks.get((left, right), _INFINITE_RANK) >= rank_limit:
            left_rank, _, left_tail = origins[left]
            right_rank, right_head, _ = origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False

    def _read_back(self, last_tokens: list[int]) -> list[int]:
        tokens, end = [], len(last_tokens) - 1
        while end:
            tokens.append(last_tokens[end])
            end -= self._lengths[tokens[-1]]
        return tokens[::-1]


def _insert(children: dict, word: str) -> None:
    """Insert a word into a compressed trie that maps each next character to (prefix, children)."""
    depth = 0
    while depth < len(word):
        edge = children.get(word[depth])
        if edge is None:
            children[word[depth]] = word, {}
            return
        prefix, subtree = edge
        if not word.startswith(prefix):
            common_length = depth + 1
            while (
                common_length < len(word)
                and word[common_length] == prefix[common_length]
            ):
                common_length += 1
            prefix, subtree = word[:common_length], {prefix[common_length]: edge}
            children[word[depth]] = prefix, subtree
        depth, children = len(prefix), subtree
