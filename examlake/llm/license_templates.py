"""Templates of common licence names and notices, used for licence detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A template text and the label of the licence it identifies."""

    label: str
    text: str


# Names of the most common licences. They are so short that only exact matches count.
NAME_TEMPLATES = (
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("gpl", "General Public License"),
)

# Opening sentences of the standard licence notices, and their common short forms.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate("apache", "Licensed under the Apache License, Version 2.0"),
    LicenseTemplate(
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "lgpl",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "agpl",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation",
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
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0 International License"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate(
        "cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0 International License"
    ),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate(
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate(
        "cc-by-nd",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)
