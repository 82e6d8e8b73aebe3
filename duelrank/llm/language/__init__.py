"""Span-level language identification."""

from duelrank.llm.language.labelling import identify_languages
from duelrank.llm.language.profiles import LanguageProfiles, fit_languages

__all__ = ["LanguageProfiles", "fit_languages", "identify_languages"]
