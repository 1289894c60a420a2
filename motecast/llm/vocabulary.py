"""A common interface to pretrained tokenizers: tiktoken rank files, Hugging Face tokenizers and SentencePiece models."""

import base64
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Any

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

# The standard byte-level BPE pre-tokenization pattern, which rank files don't include. Grouping the alternatives
# that need no lookahead lets tiktoken delegate them to its fast regex engine as one unit. Whitespace before the
# lookahead is matched in chunks, since a million single steps would overflow the backtracking engine's stack.
BYTE_BPE_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|(?:\s{4096})*\s{1,4096}(?!\S)|\s+"""


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer for use in tasks. Its size is fixed by its file, and each worker deserializes it once."""

    name: str
    size: int
    end_id: int
    tokenizer: Broadcast
    encode_with: Callable[[Any, str], Sequence[int]]

    @property
    def dtype(self) -> np.dtype:
        """The smallest little-endian dtype (uint16 or uint32) that fits all token ids."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    def encode(self, text: str) -> np.ndarray:
        """Encode ``text`` without truncation and append ``end_id``. Special token strings are treated as plain text."""
        token_ids = self.encode_with(self.tokenizer.value, text)
        return np.concatenate(
            [token_ids, [self.end_id]], dtype=self.dtype, casting="unsafe"
        )


def _encode_with_tokenizers(tokenizer: Any, text: str) -> list[int]:
    # This setting is lost when the tokenizer is serialized for a task.
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text, add_special_tokens=False).ids


def load_vocabulary(
    spark: SparkSession, path: str, end_token: str = "<|endoftext|>"
) -> Vocabulary:
    """Load a local ``.tiktoken``, ``.json`` or ``.model`` file. Only that format's library needs to be installed.

    The end-of-document id is the id after the highest rank for a tiktoken file, the id of
    ``end_token`` for a JSON file, or the EOS id for a SentencePiece model.
    """
    file = Path(path)
    broadcast = spark.sparkContext.broadcast
    if file.suffix == ".tiktoken":
        import tiktoken

        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, file.read_bytes().splitlines())
        }
        encoding = tiktoken.Encoding(
            file.stem,
            pat_str=BYTE_BPE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        end_id = max(ranks.values()) + 1
        return Vocabulary(
            file.name,
            end_id + 1,
            end_id,
            broadcast(encoding),
            tiktoken.Encoding.encode_to_numpy,
        )
    if file.suffix == ".json":
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if (end_id := tokenizer.token_to_id(end_token)) is None:
            raise ValueError(f"{path} has no token {end_token}")
        return Vocabulary(
            file.name,
            tokenizer.get_vocab_size(),
            end_id,
            broadcast(tokenizer),
            _encode_with_tokenizers,
        )
    if file.suffix == ".model":
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_file=path)
        return Vocabulary(
            file.name,
            processor.vocab_size(),
            processor.eos_id(),
            broadcast(processor),
            SentencePieceProcessor.encode,
        )
    raise ValueError(f"{path} is not a .tiktoken, .json or .model file")
