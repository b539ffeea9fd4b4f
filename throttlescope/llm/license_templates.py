"""Text templates for detecting well-known licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for a license.

    Spans scoring at least `min_score` are assigned `label`. A score of 1 is an exact match.
    """

    label: str
    text: str
    min_score: float = 1.0


# Phrases that identify a license regardless of context.
BASE_PHRASES = (
    LicenseTemplate("mit", "under the MIT license"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# Additional license names and standard public license notices. Notices often vary slightly in wording.
NOTICES = (
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction""",
        0.7,
    ),
    LicenseTemplate(
        "apache-2",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License.""",
        0.8,
    ),
    LicenseTemplate(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
        0.7,
    ),
    LicenseTemplate(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted""",
        0.7,
    ),
    LicenseTemplate(
        "gpl-family",
        """is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation""",
        0.7,
    ),
    LicenseTemplate(
        "mpl-2",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If
        a copy of the MPL was not distributed with this file""",
        0.7,
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        0.8,
    ),
)
