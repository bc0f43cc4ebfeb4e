"""Templates for license detection: the names and standard notices of common public licenses."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Assigns ``label`` to blocks containing at least a ``threshold`` fraction of the distinct words in ``text``."""

    label: str
    text: str
    threshold: float = 0.8


# Exact phrases, matched anywhere in a document, and their license labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# License names can differ by a single word or digit, so every word must match.
_NAMES = (
    ("agpl-3", "GNU Affero General Public License, version 3"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache-2", "Apache License 2.0"),
    ("bsd-2-clause", "BSD 2-Clause License"),
    ("bsd-3-clause", "BSD 3-Clause License"),
    ("cc0", "CC0 1.0 Universal"),
    ("gfdl", "GNU Free Documentation License"),
    ("gpl-2", "GNU General Public License, version 2"),
    ("gpl-3", "GNU General Public License, version 3"),
    ("lgpl-2.1", "GNU Lesser General Public License, version 2.1"),
    ("lgpl-3", "GNU Lesser General Public License, version 3"),
    ("mit", "The MIT License"),
    ("mpl-2", "Mozilla Public License 2.0"),
)

# Excerpts from standard license notices, which are often quoted with small changes.
_NOTICES = (
    (
        "apache-2",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the "
        "License",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    (
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# Codes and full names of the six Creative Commons licenses.
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-sa": "Attribution-ShareAlike",
}

TEMPLATES = (
    *(Template(label, name, 1.0) for label, name in _NAMES),
    *(Template(label, notice) for label, notice in _NOTICES),
    *(
        Template(f"cc-{code}", text, 1.0)
        for code, name in _CREATIVE_COMMONS.items()
        for text in (
            f"Licensed under CC {code}",
            f"CC {code} 4.0",
            f"Creative Commons {name}",
        )
    ),
)
