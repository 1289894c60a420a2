"""Licence notice templates and a built-in catalogue of common licences."""

import re
import string
from dataclasses import dataclass
from functools import cached_property

# A word is a run of digits, letters and non-ASCII characters. ASCII letters must be lowercased first.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Confidence that a matched licence applies: a text may mention a licence without being licensed under it.
MENTION_CONFIDENCE = 0.5
NOTICE_CONFIDENCE = 1.0

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _tokenize_words(text: str) -> list[str]:
    return re.findall(LICENSE_WORD_PATTERN, text.translate(_ASCII_LOWERCASE_TABLE))


@dataclass(frozen=True)
class LicenseTemplate:
    """The notice text for the licence ``label``. Braces mark the required *key phrases*."""

    label: str
    text: str
    confidence: float = NOTICE_CONFIDENCE

    def __post_init__(self) -> None:
        if (
            not self.key_phrases
            or not all(words for _, words in self.key_phrases)
            or not 0 < self.confidence <= 1
        ):
            raise ValueError(
                f"a template of {self.label} needs key phrases with words, and a confidence up to 1"
            )

    @cached_property
    def words(self) -> list[str]:
        """The template text tokenized into words."""
        return _tokenize_words(self.text)

    @cached_property
    def key_phrases(self) -> list[tuple[int, list[str]]]:
        """A ``(word offset, words)`` pair for each key phrase."""
        matches = re.finditer(r"\{[^{}]*\}", self.text)
        return [
            (
                len(_tokenize_words(self.text[: match.start()])),
                _tokenize_words(match[0]),
            )
            for match in matches
        ]


# Standard names of the four most common licences.
COMMON_NAME_TEMPLATES = (
    LicenseTemplate("gpl", "{GNU General Public License}", MENTION_CONFIDENCE),
    LicenseTemplate("apache", "{Apache License}", MENTION_CONFIDENCE),
    LicenseTemplate("cc-by", "{CC BY}", MENTION_CONFIDENCE),
    LicenseTemplate("mit", "{MIT License}", MENTION_CONFIDENCE),
)

# Additional licence names and SPDX tags.
_SPDX_FAMILIES = "mit apache gpl lgpl agpl mpl bsd isc".split()
_OTHER_NAME_TEMPLATES = (
    LicenseTemplate("lgpl", "{GNU Lesser General Public License}", MENTION_CONFIDENCE),
    LicenseTemplate("agpl", "{GNU Affero General Public License}", MENTION_CONFIDENCE),
    LicenseTemplate("gfdl", "{GNU Free Documentation License}", MENTION_CONFIDENCE),
    LicenseTemplate("mpl", "{Mozilla Public License}", MENTION_CONFIDENCE),
    LicenseTemplate("epl", "{Eclipse Public License}", MENTION_CONFIDENCE),
    LicenseTemplate("bsd", "{BSD License}", MENTION_CONFIDENCE),
    LicenseTemplate("cc-by", "{Creative Commons Attribution}", MENTION_CONFIDENCE),
    LicenseTemplate("cc-by-nc", "{CC BY-NC}", MENTION_CONFIDENCE),
    LicenseTemplate(
        "cc-by-nc", "{Creative Commons Attribution-NonCommercial}", MENTION_CONFIDENCE
    ),
    LicenseTemplate("cc-by-nd", "{CC BY-ND}", MENTION_CONFIDENCE),
    LicenseTemplate("cc-by-sa", "{CC BY-SA}", MENTION_CONFIDENCE),
    LicenseTemplate(
        "cc-by-sa", "{Creative Commons Attribution-ShareAlike}", MENTION_CONFIDENCE
    ),
    LicenseTemplate("cc0", "{CC0 1.0}", MENTION_CONFIDENCE),
    LicenseTemplate("all-rights-reserved", "{All rights reserved}", MENTION_CONFIDENCE),
    *(
        LicenseTemplate(name, f"{{SPDX-License-Identifier: {name}}}")
        for name in _SPDX_FAMILIES
    ),
)

# The boilerplate notices recommended by each licence, plus common one-line forms.
_NOTICE_TEMPLATES = (
    LicenseTemplate("gpl", "licensed under the {GNU General Public License}"),
    LicenseTemplate("apache", "Licensed under the {Apache License}"),
    LicenseTemplate("mit", "Released under the {MIT License}"),
    LicenseTemplate("mit", "Licensed under the {MIT License}"),
    LicenseTemplate("cc-by", "Licensed under {CC BY}"),
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software {without restriction}, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies",
    ),
    LicenseTemplate(
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.{apache.org/licenses}/LICENSE-2.0",
    ),
    *(
        LicenseTemplate(
            label,
            "This program is free software: you can {redistribute it} and/or modify it under the terms of the "
            f"{{GNU {name} Public}} License as published by the Free Software Foundation",
        )
        for label, name in (
            ("gpl", "General"),
            ("lgpl", "Lesser General"),
            ("agpl", "Affero General"),
        )
    ),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} provided "
        "that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose {with or without fee} is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}",
    ),
    LicenseTemplate(
        "unlicense",
        "This is {free and unencumbered} software released into the {public domain}",
    ),
)

DEFAULT_TEMPLATES = (*COMMON_NAME_TEMPLATES, *_OTHER_NAME_TEMPLATES, *_NOTICE_TEMPLATES)
