"""Default templates for license scanning."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """License text that identifies ``label``. A span matches if its word edit similarity reaches ``min_similarity``."""

    label: str
    text: str
    min_similarity: float = 0.8


# Short phrases that require an exact word-for-word match.
KEY_PHRASES = (
    Template("cc-by", "cc by", 1.0),
    Template("gpl", "general public license", 1.0),
    Template("reserved", "all rights reserved", 1.0),
)

# Typical one-line statements and standard notices for common public licenses.
NOTICES = (
    Template("agpl", "GNU Affero General Public License", 1.0),
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Template(
        "apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        "applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template("cc-by", "Creative Commons Attribution 4.0 International License"),
    Template("cc-by-nc", "CC BY-NC", 1.0),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial", 1.0),
    Template("cc-by-nd", "CC BY-ND", 1.0),
    Template("cc-by-sa", "CC BY-SA", 1.0),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike", 1.0),
    Template("cc0", "CC0 1.0 Universal", 1.0),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    Template("gpl-2.0", "GNU General Public License, version 2", 1.0),
    Template("gpl-3.0", "GNU General Public License, version 3", 1.0),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    Template("lgpl", "GNU Lesser General Public License", 1.0),
    Template("mit", "under the MIT License", 1.0),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
