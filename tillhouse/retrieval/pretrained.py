"""Compute semantic embeddings with a pretrained sentence model in ONNX format.

Requires ``onnxruntime`` and ``tokenizers`` on the executors. No weights ship with the package.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tillhouse.retrieval.encoders import DIMENSION


@dataclass(frozen=True)
class SentenceEncoder:
    """Encodes text as mean-pooled, L2-normalized transformer token embeddings.

    ``model_dir`` must contain ``model.onnx`` and ``tokenizer.json`` on every executor, for example
    via ``spark.archives``. Text longer than the model's context window is encoded in multiple
    windows rather than truncated.
    """

    model_dir: str
    dimension: int = DIMENSION
    tokens_per_window: int = 256
    windows_per_call: int = 64

    def __call__(self, texts: pa.Array) -> np.ndarray:
        non_blank_texts = {
            row: text
            for row, text in enumerate(texts.to_pylist())
            if text and text.strip()
        }
        encodings = self._tokenizer.encode_batch(list(non_blank_texts.values()))
        windows = [
            (row, window.ids)
            for row, encoding in zip(non_blank_texts, encodings)
            for window in (encoding, *encoding.overflowing)
        ]
        windows.sort(key=lambda window: len(window[1]))
        sums = np.zeros((len(texts), self.dimension))
        for start in range(0, len(windows), self.windows_per_call):
            rows, token_ids = zip(*windows[start : start + self.windows_per_call])
            np.add.at(sums, list(rows), self._token_sums(token_ids))
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        return (sums / np.where(norms > 0, norms, 1)).astype(np.float32)

    def _token_sums(self, windows: tuple[list[int], ...]) -> np.ndarray:
        lengths = np.array([len(window) for window in windows])
        mask = np.arange(lengths.max()) < lengths[:, None]
        input_ids = np.zeros(mask.shape, np.int64)
        input_ids[mask] = np.concatenate(windows)
        available_inputs = {
            "input_ids": input_ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(input_ids),
        }
        inputs = {
            spec.name: available_inputs[spec.name]
            for spec in self._session.get_inputs()
        }
        token_embeddings = self._session.run(None, inputs)[0]
        return (token_embeddings * mask[:, :, None]).sum(axis=1)

    @cached_property
    def _tokenizer(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(f"{self.model_dir}/tokenizer.json")
        tokenizer.no_padding()
        tokenizer.enable_truncation(self.tokens_per_window)
        return tokenizer

    @cached_property
    def _session(self):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(f"{self.model_dir}/model.onnx", options)
