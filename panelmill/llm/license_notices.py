"""Notice templates for common licenses, used by the license scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelmill.llm.columns import create_literal_df

# SPDX identifiers mapped to the names used to cite each license in text.
LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0"],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0"],
    "GPL-1.0": ["the GNU General Public License, version 1"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "ISC": ["the ISC License"],
    "LGPL-2.0": ["the GNU Lesser General Public License, version 2"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
}
# License families that may be cited without a version, or with a version not listed above.
FAMILY_NAMES = {
    "AGPL-unknown-version": ["the GNU Affero General Public License"],
    "Apache-unknown-version": ["the Apache License"],
    "GPL-unknown-version": ["the GNU General Public License"],
    "LGPL-unknown-version": ["the GNU Lesser General Public License"],
    "MPL-unknown-version": ["the Mozilla Public License"],
}
GRANT_PHRASES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "under the terms of",
)
# Creative Commons license conditions (abbreviation to full name) and versions.
CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
    "published by the Free Software Foundation, either version {} of the License"
)
# Opening sentences of licenses and their standard file headers, plus the "All rights reserved" notice.
STANDARD_TEXTS = [
    ("AGPL-3.0", _GNU_HEADER.format("Affero General", 3)),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    ("GPL-1.0", _GNU_HEADER.format("General", 1)),
    ("GPL-2.0", _GNU_HEADER.format("General", 2)),
    ("GPL-3.0", _GNU_HEADER.format("General", 3)),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    ("LGPL-2.0", _GNU_HEADER.format("Lesser General", 2)),
    ("LGPL-2.1", _GNU_HEADER.format("Lesser General", 2.1)),
    ("LGPL-3.0", _GNU_HEADER.format("Lesser General", 3)),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("All-Rights-Reserved", "All rights reserved"),
]


def build_default_templates(spark: SparkSession) -> DataFrame:
    """Build (license, text) templates from all grant phrase and name pairs, CC marks, SPDX tags and standard texts."""
    names = [
        (license_id, name)
        for license_id, aliases in (LICENSE_NAMES | FAMILY_NAMES).items()
        for name in aliases
    ]
    grant_notices = [
        (license_id, f"{grant} {name}")
        for license_id, name in names
        for grant in GRANT_PHRASES
    ]
    cc_marks = [
        (f"CC-{conditions}-{version}", f"{mark} {version}")
        for conditions, full_name in CC_CONDITIONS.items()
        for version in CC_VERSIONS
        for mark in (
            f"CC {conditions}",
            f"Creative Commons {_spell_cc_conditions(version, full_name)}",
        )
    ]
    spdx_tags = [
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in LICENSE_NAMES | dict(cc_marks)
    ]
    return create_literal_df(
        spark,
        grant_notices + cc_marks + spdx_tags + STANDARD_TEXTS,
        "license string, text string",
    )


def _spell_cc_conditions(version: str, conditions: str) -> str:
    return (
        conditions
        if version >= "4.0"
        else conditions.replace("NoDerivatives", "NoDerivs")
    )
