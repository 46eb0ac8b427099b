"""Licence notice templates by family, and hard negatives that resemble them."""

from __future__ import annotations

# Common phrases for releasing a work under a named licence.
_GRANT_TEMPLATES = (
    "Licensed under {}.",
    "This work is licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "Text is available under {}.",
)


def _build_notices(
    names: list[str], spdx_ids: list[str], *paragraphs: str
) -> tuple[str, ...]:
    return (
        *(template.format(name) for name in names for template in _GRANT_TEMPLATES),
        *(f"SPDX-License-Identifier: {spdx_id}" for spdx_id in spdx_ids),
        *paragraphs,
    )


def _build_gnu_notices(title: str, abbrev: str, *versions: str) -> tuple[str, ...]:
    name = f"the GNU {title} Public License"
    return _build_notices(
        [
            name,
            f"the {abbrev}",
            *(f"{name}, version {version}" for version in versions),
        ],
        [f"{abbrev}-{float(version)}" for version in versions],
        f"This program is free software: you can redistribute it and/or modify it under the terms "
        f"of {name} as published by the Free Software Foundation.",
        f"You should have received a copy of {name} along with this program.",
    )


def _build_creative_commons_notices(*variants: tuple[str, str]) -> tuple[str, ...]:
    return _build_notices(
        [
            name
            for title, abbrev in variants
            for name in (
                f"CC {abbrev} 4.0",
                f"a Creative Commons {title} 4.0 International License",
            )
        ],
        [f"CC-{abbrev}-4.0" for _, abbrev in variants],
    )


# Each licence's names and SPDX ids are followed by the opening of its text or recommended header.
NOTICES = {
    "apache": _build_notices(
        ["the Apache License, Version 2.0", "the Apache 2.0 license"],
        ["Apache-2.0"],
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements.",
    ),
    "mit": _build_notices(
        ["the MIT License"],
        ["MIT"],
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction.",
    ),
    "bsd": _build_notices(
        ["the BSD License", "the BSD 3-Clause License", "the BSD 2-Clause License"],
        ["BSD-3-Clause", "BSD-2-Clause"],
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license.",
    ),
    "isc": _build_notices(
        ["the ISC License"],
        ["ISC"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted.",
    ),
    "mpl": _build_notices(
        ["the Mozilla Public License 2.0"],
        ["MPL-2.0"],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "gpl": _build_gnu_notices("General", "GPL", "2", "3"),
    "lgpl": _build_gnu_notices("Lesser General", "LGPL", "2.1", "3"),
    "agpl": _build_gnu_notices("Affero General", "AGPL", "3"),
    "cc-by": _build_creative_commons_notices(("Attribution", "BY")),
    "cc-by-sa": _build_creative_commons_notices(("Attribution-ShareAlike", "BY-SA")),
    "cc-by-nd": _build_creative_commons_notices(("Attribution-NoDerivatives", "BY-ND")),
    "cc-by-nc": _build_creative_commons_notices(
        ("Attribution-NonCommercial", "BY-NC"),
        ("Attribution-NonCommercial-ShareAlike", "BY-NC-SA"),
        ("Attribution-NonCommercial-NoDerivatives", "BY-NC-ND"),
    ),
    "public-domain": _build_notices(
        ["CC0 1.0 Universal", "the Unlicense"],
        ["CC0-1.0", "Unlicense"],
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
}

# Copyright lines that often accompany a notice and don't change what it grants.
COPYRIGHT_LINES = (
    "Copyright (c) 2020 the authors.",
    "Copyright 2020 the authors. All rights reserved.",
)

# Sentences that share vocabulary with notices but grant no known licence.
HARD_NEGATIVES = (
    *(
        template.format(name)
        for name in ("the Example License", "state law")
        for template in _GRANT_TEMPLATES
    ),
    "SPDX-License-Identifier: Other-1.0",
    "The motorist was released under the condition that the license is handed in.",
    "The general public may apply for a fishing license free of charge.",
    "The Apache web server, version 2.0, was released in the spring.",
    "They studied at MIT and ran BSD, Mozilla and GNU software.",
    "Er kam mit dem Zug und nicht mit allen.",
    "All seats are reserved, and the rights of all passengers are respected.",
    "A creative use of the commons, with attribution, is an international concern.",
    "This domain is open to the public under the terms of a universal agreement.",
    "You should have received a copy of the program by mail, cc the author.",
)
