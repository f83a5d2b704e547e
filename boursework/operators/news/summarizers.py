"""Summarisers: callables that take a text and the summary's minimum and maximum word counts."""

import math
from collections import Counter
from collections.abc import Callable
from functools import cached_property
from itertools import accumulate, pairwise

Summarizer = Callable[[str, int, int], str]

# Upper estimate of the number of tokens per word for a pretrained model.
_TOKENS_PER_WORD = 2


class ModelUnavailableError(RuntimeError):
    """Raised when the model can't be loaded. Unlike a per-row error, this fails the job."""


def key_sentences(text: str, min_words: int, max_words: int) -> str:
    """Build an extractive summary from the top-scoring sentences, in their original order.

    Sentences with long, frequent terms score highest. A sentence is truncated only if the selected
    whole sentences don't reach ``min_words`` within ``max_words``.
    """
    words = text.split()
    if len(words) <= max_words:
        return " ".join(words)

    terms = [word.strip(".,;:!?()\"'") for word in text.lower().split()]
    term_weights = {
        term: len(term) * math.log(count) for term, count in Counter(terms).items()
    }
    prefix_sums = [0.0, *accumulate(map(term_weights.get, terms))]
    sentence_ends = [
        end for end, word in enumerate(words[:-1], start=1) if word[-1] in ".!?"
    ]
    sentences = [
        range(start, end) for start, end in pairwise([0, *sentence_ends, len(words)])
    ]
    sentences.sort(key=lambda s: (prefix_sums[s.start] - prefix_sums[s.stop]) / len(s))

    selected: list[int] = []
    skipped: list[int] = []
    for sentence in sentences:
        (selected if len(selected) + len(sentence) <= max_words else skipped).extend(
            sentence
        )
    if len(selected) < min_words:
        selected += skipped[: max_words - len(selected)]
    return " ".join(words[i] for i in sorted(selected))


def with_input_limit(model: Summarizer, limit: int) -> Summarizer:
    """Wrap ``model`` to reject texts over ``limit`` words, like a language model's input limit."""

    def wrapper(text: str, min_words: int, max_words: int) -> str:
        if len(text.split()) > limit:
            raise ValueError(f"the text has more than {limit} words")
        return model(text, min_words, max_words)

    return wrapper


class PretrainedSummarizer:
    """Abstractive summariser backed by a ``transformers`` model that is loaded once per task.

    Requires the ``pretrained`` extra on every executor. Sampling is disabled, so the output is
    deterministic.
    """

    def __init__(self, model_name: str) -> None:
        self.model_name = model_name

    @cached_property
    def _model(self) -> Callable[..., list[dict[str, str]]]:
        try:
            from transformers import pipeline

            return pipeline("summarization", model=self.model_name)
        except Exception as exc:
            raise ModelUnavailableError(
                f"can't load the model {self.model_name!r}"
            ) from exc

    def __call__(self, text: str, min_words: int, max_words: int) -> str:
        min_tokens = min_words * _TOKENS_PER_WORD
        max_tokens = max_words * _TOKENS_PER_WORD
        [result] = self._model(
            text, min_length=min_tokens, max_length=max_tokens, do_sample=False
        )
        return " ".join(result["summary_text"].split()[:max_words])
