"""Chat formatting in windows of a token budget.

Turns are written as

    <|im_start|>role
    text<|im_end|>

and a conversation is cut into windows at turns: running sums of the turns'
tokens tell how many fit.  A window that continues a conversation repeats its
opening system turn and, as far as ``history`` allows, the turns just before
it.  The loss covers the assistants' texts and leaves repeated turns out, so
each text is a target once.

Control strings of this template and of other common ones, when they occur in
a text, get a backslash after their first character (and one more if they have
some already), which ``unescape`` takes out again.

A conversation is read as a stream in turn order: a task holds one window at a
time, however long the conversation is.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame

BUDGET = 2048
HISTORY = 512
CONTROL = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]",
           "<<SYS>>", "<</SYS>>")
#: How a byte-pair vocabulary cuts a text before merging.
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
WINDOWS = ("conv_id long, window long, text string, n_turns long, n_repeated long, n_tokens long, "
           "loss array<struct<start:long,end:long>>")

_PLAIN = re.compile("|".join(re.escape(c[0]) + r"(?=\\*" + re.escape(c[1:]) + ")" for c in CONTROL))
_MARKED = re.compile("|".join(re.escape(c[0]) + r"\\(?=\\*" + re.escape(c[1:]) + ")" for c in CONTROL))
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without control strings; ``unescape`` restores it."""
    return _PLAIN.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _MARKED.sub(lambda m: m[0][0], text)


def _role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _read_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


@lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    import tiktoken

    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def token_counter(vocabulary: str) -> Callable[[str], int]:
    """Counts tokens under the byte-pair ranks in the file ``vocabulary``.  The
    file is read here, once, and travels with the function."""
    with open(vocabulary, "rb") as file:
        ranks = file.read()
    return lambda text: len(_encoding(ranks).encode_ordinary(text))


class Windows:
    """Cuts one conversation, given turn by turn, into windows."""

    def __init__(self, conv_id: int, count: Callable[[str], int], budget: int, history: int):
        self.conv_id, self.count, self.budget, self.history = conv_id, count, budget, history
        self.number, self.system = 0, None
        self.repeated: list[tuple] = []
        self.fresh: list[tuple] = []
        self.recent: deque[tuple] = deque()

    def add(self, role: str, text: str) -> Iterator[dict]:
        """Take the next turn; gives the window that it doesn't fit into any more."""
        head, body = f"<|im_start|>{_role(role)}\n", escape(text)
        turn = head, body, role == "assistant", self.count(f"{head}{body}<|im_end|>\n")
        if self.fresh and self._tokens(self.repeated) + self._tokens(self.fresh) + turn[3] > self.budget:
            yield self.close()
            first = [self.system] if self.system else []
            room = min(self.history, self.budget - turn[3] - self._tokens(first))
            while self.recent and self._tokens(self.recent) > room:
                self.recent.popleft()
            self.repeated = first + list(self.recent)
        if not self.number and not self.fresh and role == "system":
            self.system = turn
        else:
            self.recent.append(turn)
            while len(self.recent) > 1 and self._tokens(self.recent) > self.history:
                self.recent.popleft()
        self.fresh.append(turn)

    @staticmethod
    def _tokens(turns) -> int:
        return sum(t[3] for t in turns)

    def close(self) -> dict:
        parts, loss, at = [], [], 0
        for k, (head, body, target, _) in enumerate(self.repeated + self.fresh):
            at += len(head)
            if target and k >= len(self.repeated):
                loss.append({"start": at, "end": at + len(body)})
            parts += head, body, "<|im_end|>\n"
            at += len(body) + len(parts[-1])
        row = {"conv_id": self.conv_id, "window": self.number, "text": "".join(parts),
               "n_turns": len(self.fresh), "n_repeated": len(self.repeated),
               "n_tokens": self._tokens(self.repeated) + self._tokens(self.fresh), "loss": loss}
        self.number, self.fresh = self.number + 1, []
        return row


def format_conversations(turns: DataFrame, count: Callable[[str], int], budget: int = BUDGET,
                         history: int = HISTORY) -> DataFrame:
    """Windows of all conversations in ``turns`` (conv_id, turn, role, text).

    conv_id; window, from 0; text; n_turns, the turns new in this window, which
    follow n_repeated ones; n_tokens; loss, the spans of characters to learn.
    Null texts and roles are empty ones.  Rows with equal turns are all kept, in
    order of role and text.  A turn longer than the budget isn't cut: it fills a
    window of its own with the system turn.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for rows in batches:
            done = []
            for conv_id, role, text in zip(rows["conv_id"], rows["role"], rows["text"]):
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        done.append(current.close())
                    current = Windows(conv_id, count, budget, history)
                done.extend(current.add(role or "", text or ""))
            if done:
                yield pd.DataFrame(done)
        if current is not None:
            yield pd.DataFrame([current.close()])

    return (turns.where("conv_id is not null").select("conv_id", "turn", "role", "text")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInPandas(cut, WINDOWS))


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in a formatted text."""
    return [(_read_role(role), unescape(body)) for role, body in _TURN.findall(text)]


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation say, read back from their text: the
    number and SHA-256 of its turns (role, newline, text, newline), length and
    SHA-256 of all text under the loss mask, and the length of the windows."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, sums = None, None

        def result() -> dict:
            return {"conv_id": current, "n_turns": sums[0], "turns_sha256": sums[1].hexdigest(),
                    "loss_chars": sums[2], "loss_sha256": sums[3].hexdigest(),
                    "formatted_chars": sums[4]}

        for rows in batches:
            done = []
            for row in rows.itertuples():
                if row.conv_id != current:
                    if sums:
                        done.append(result())
                    current, sums = row.conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(row.text)[row.n_repeated:]:
                    sums[0] += 1
                    sums[1].update(f"{role}\n{text}\n".encode("utf-8", "replace"))
                for span in row.loss:
                    learnt = unescape(row.text[span["start"]:span["end"]])
                    sums[2] += len(learnt)
                    sums[3].update(learnt.encode("utf-8", "replace"))
                sums[4] += len(row.text)
            if done:
                yield pd.DataFrame(done)
        if sums:
            yield pd.DataFrame([result()])

    return (windows.repartition("conv_id").sortWithinPartitions("conv_id", "window")
            .mapInPandas(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                 "loss_sha256 string, formatted_chars long"))
