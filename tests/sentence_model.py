"""Build a stub ONNX sentence embedding model that maps each word to a fixed vector."""

from pathlib import Path

import numpy as np
import pytest

# ONNX TensorProto.DataType enum values.
FLOAT, INT64 = 1, 7


def write_sentence_model(model_dir: Path, embeddings: dict[str, list[float]]) -> str:
    """Write ``tokenizer.json`` and ``model.onnx``. The word ``?`` stands for any unknown one."""
    tokenizers = pytest.importorskip("tokenizers")
    pytest.importorskip("onnxruntime")
    vocabulary = {word: token_id for token_id, word in enumerate(embeddings)}
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(vocabulary, "?"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(model_dir / "tokenizer.json"))

    embedding_table = np.array(list(embeddings.values()), np.float32)
    shape = [(1, size) for size in embedding_table.shape]
    graph = message(
        (1, message((1, b"table"), (1, b"input_ids"), (2, b"tokens"), (4, b"Gather"))),
        (2, b"lookup"),
        (5, message(*shape, (2, FLOAT), (8, b"table"), (9, embedding_table.tobytes()))),
        (11, encode_value_info(b"input_ids", INT64)),
        (12, encode_value_info(b"tokens", FLOAT)),
    )
    ir_version, opset = 8, message((2, 13))
    (model_dir / "model.onnx").write_bytes(
        message((1, ir_version), (7, graph), (8, opset))
    )
    return str(model_dir)


def encode_value_info(name: bytes, element_type: int) -> bytes:
    return message((1, name), (2, message((1, message((1, element_type))))))


def message(*fields: tuple[int, int | bytes]) -> bytes:
    """Encode ``(field_number, value)`` pairs as a protobuf message."""
    return b"".join(
        (
            encode_varint(field_number << 3) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(field_number << 3 | 2)
            + encode_varint(len(value))
            + value
        )
        for field_number, value in fields
    )


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )
