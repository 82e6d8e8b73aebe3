"""Count tokens in texts of any length using a public tokenizer."""

from duelrank.llm.tokens.counting import count_tokens

__all__ = ["count_tokens"]
