"""License name and notice templates matched by the license scan."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    label: str
    text: str
    is_name: bool = (
        False  # License names require an exact match; notices allow fuzzy matching.
    )


# Names commonly used to refer to the most popular licenses.
NAME_TEMPLATES = (
    LicenseTemplate("gpl", "GNU General Public License", is_name=True),
    LicenseTemplate("apache", "Apache License", is_name=True),
    LicenseTemplate("cc-by", "CC BY", is_name=True),
    LicenseTemplate("mit", "MIT License", is_name=True),
)

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} as "
    "published by the Free Software Foundation"
)

# The opening words of standard public license notices, and phrases that restrict reuse.
NOTICE_TEMPLATES = (
    LicenseTemplate("gpl", _GNU_NOTICE.format("GNU General Public License")),
    LicenseTemplate("lgpl", _GNU_NOTICE.format("GNU Lesser General Public License")),
    LicenseTemplate("agpl", _GNU_NOTICE.format("GNU Affero General Public License")),
    LicenseTemplate(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License",
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free "
        "to copy, modify, publish, use, compile, sell, or distribute this software",
    ),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

TEMPLATES = NAME_TEMPLATES + NOTICE_TEMPLATES
