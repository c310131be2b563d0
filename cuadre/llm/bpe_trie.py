"""Batch byte-pair encoding of words using a prefix trie.

Dropping the last token of an encoding leaves the encoding of a shorter prefix. Each trie node
therefore needs only one state, the last token of its prefix, and all words below it share that
work. Of the tokens that end at a node, exactly one can follow the last token of the preceding
prefix without a merge crossing their boundary; that token is the node's last token.
"""

from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
from tokenizers.pre_tokenizers import ByteLevel

# With an end-of-word suffix, this code point offset shifts a word's last symbol out of the byte alphabet.
_WORD_END_SHIFT = 0x200
_NO_TOKEN = -1
_NO_MERGE_RANK = float("inf")
_CACHE_SIZE = 1 << 16


class _Node:
    """A radix trie node. Non-branching paths are compressed into a single edge."""

    __slots__ = ("children", "edge", "word")

    def __init__(self, edge: str) -> None:
        self.edge = edge
        self.children: dict[str, _Node] = {}
        self.word: str | None = None

    def insert(self, symbols: str) -> "_Node":
        """Return the node for `symbols`, creating it if needed."""
        node, depth = self, 0
        while depth < len(symbols):
            child = node.children.get(symbols[depth])
            if child is None:
                child = node.children[symbols[depth]] = _Node(symbols[depth:])
            elif not symbols.startswith(child.edge, depth):
                prefix_length = 1
                while symbols.startswith(
                    child.edge[prefix_length], depth + prefix_length
                ):
                    prefix_length += 1
                split_node = node.children[symbols[depth]] = _Node(
                    child.edge[:prefix_length]
                )
                child.edge = child.edge[prefix_length:]
                split_node.children[child.edge[0]] = child
                child = split_node
            node, depth = child, depth + len(child.edge)
        return node


class TrieEncoder:
    """Encoder that applies the merges of a byte-level BPE `model` from a `tokenizers` file."""

    def __init__(self, model: dict) -> None:
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self._shift = _WORD_END_SHIFT if word_suffix else 0
        token_texts = {}
        for symbol in ByteLevel.alphabet():
            token_texts[vocabulary[symbol]] = symbol
            token_texts[vocabulary[symbol + word_suffix]] = chr(
                ord(symbol) + self._shift
            )
        # Map each token to the (rank, left token, right token) of the merge that produces it.
        self._origins = dict.fromkeys(token_texts, (-1, _NO_TOKEN, _NO_TOKEN))
        self._ranks: dict[tuple[int, int], int] = {}
        forward_refs = set()
        for rank, merge in enumerate(model["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left, right, token = (
                vocabulary[first],
                vocabulary[second],
                vocabulary[first + second],
            )
            if missing := {part for part in (left, right) if part not in token_texts}:
                forward_refs |= missing
            elif self._stay_apart(left, right):
                if token in forward_refs:
                    raise ValueError(
                        f"{first + second!r} is merged on before it is made"
                    )
                self._ranks[left, right], self._origins[token] = rank, (
                    rank,
                    left,
                    right,
                )
                token_texts[token] = token_texts[left] + token_texts[right]
        self._lengths = {token: len(text) for token, text in token_texts.items()}
        self._longest = max(self._lengths.values())
        self._tokens = ahocorasick.Automaton()
        for token, text in token_texts.items():
            self._tokens.add_word(text, token)
        self._tokens.make_automaton()
        self._may_follow = lru_cache(_CACHE_SIZE)(self._stay_apart)

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Map each word to its token ids. Words must be non-empty and use the byte-level alphabet."""
        root = _Node("")
        for word in words:
            root.insert(word[:-1] + chr(ord(word[-1]) + self._shift)).word = word

        encodings = {}
        lengths = self._lengths
        may_follow = self._may_follow
        # last_tokens[n] is the last token of the first n symbols on the path to the current node.
        last_tokens = [_NO_TOKEN]
        stack = [(root, 0, "")]
        while stack:
            node, depth, tail = stack.pop()
            del last_tokens[depth + 1 :]
            # A token that ends on this edge may start in the tail of the preceding path.
            symbols = tail + node.edge
            start_depth = depth - len(tail) + 1
            for end, token in self._tokens.iter(symbols):
                if start_depth + end == len(last_tokens):
                    previous_token = last_tokens[-lengths[token]]
                    if previous_token == _NO_TOKEN or may_follow(previous_token, token):
                        last_tokens.append(token)
            if node.word is not None:
                encodings[node.word] = self._read_back(last_tokens)
            for child in node.children.values():
                stack.append((child, len(last_tokens) - 1, symbols[-self._longest :]))
        return encodings

    def _read_back(self, last_tokens: list[int]) -> list[int]:
        ids, depth = [], len(last_tokens) - 1
        while depth:
            ids.append(last_tokens[depth])
            depth -= self._lengths[last_tokens[depth]]
        return ids[::-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether encoding the concatenated text of two tokens yields the same two tokens.

        Their merges are undone in reverse rank order. At each step, the two tokens adjacent to the
        boundary must not have a higher-priority merge of their own. Ties go to the leftmost merge.
        """
        min_allowed_rank = _NO_MERGE_RANK
        while self._ranks.get((left, right), _NO_MERGE_RANK) >= min_allowed_rank:
            left_rank, _, inner_left = self._origins[left]
            right_rank, inner_right, _ = self._origins[right]
            if left_rank > right_rank:
                left, min_allowed_rank = inner_left, left_rank
            elif right_rank >= 0:
                right = inner_right
                min_allowed_rank = right_rank + 1
            else:
                return True
        return False
