"""Text templates for licence detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

# Licence names as they appear in short notices, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "MIT": ("the MIT License",),
    "Apache-2.0": ("the Apache License, Version 2.0",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "ISC": ("the ISC License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "GPL-2.0": ("the GNU General Public License, version 2",),
    "GPL-3.0": ("the GNU General Public License, version 3",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
}
_SHORT_NOTICES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
)

# Official licence texts and standard file headers.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_APACHE_TITLE = (
    "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"
)
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""
_GNU_TITLE = "{name} Version {version}, {date}"
_GNU_LICENSES = {
    "GPL-2.0": {
        "name": "GNU General Public License",
        "version": "2",
        "date": "June 1991",
    },
    "GPL-3.0": {
        "name": "GNU General Public License",
        "version": "3",
        "date": "29 June 2007",
    },
    "LGPL-2.1": {
        "name": "GNU Lesser General Public License",
        "version": "2.1",
        "date": "February 1999",
    },
    "LGPL-3.0": {
        "name": "GNU Lesser General Public License",
        "version": "3",
        "date": "29 June 2007",
    },
    "AGPL-3.0": {
        "name": "GNU Affero General Public License",
        "version": "3",
        "date": "19 November 2007",
    },
}

TEMPLATES = (
    ("MIT", _MIT),
    ("Apache-2.0", _APACHE_HEADER),
    ("Apache-2.0", _APACHE_TITLE),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    ("ISC", _ISC),
    ("MPL-2.0", _MPL_HEADER),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("proprietary", "All rights reserved."),
    *(
        (key, template.format(**fields))
        for key, fields in _GNU_LICENSES.items()
        for template in (_GNU_HEADER, _GNU_TITLE)
    ),
    *(
        (key, notice.format(name))
        for key, names in _LICENSE_NAMES.items()
        for name in names
        for notice in _SHORT_NOTICES
    ),
    *((key, f"SPDX-License-Identifier: {key}") for key in _LICENSE_NAMES),
)


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return `TEMPLATES` as a DataFrame with `license` and `text` columns."""
    rows = (
        struct(lit(key).alias("license"), lit(text).alias("text"))
        for key, text in TEMPLATES
    )
    return spark.range(0, 1, numPartitions=1).select(inline(array(*rows)))
