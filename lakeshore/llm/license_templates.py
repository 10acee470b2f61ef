"""License notices as templates in the markup of public license lists.

`<<beginOptional>>...<<endOptional>>` marks wording that may be absent, `<<var>>` wording that may be
replaced by one or more words (such as the holder of a copyright). All other words are mandatory.
"""

#: Short mentions: label and phrase. Every place where the words stand consecutively counts.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices: label and wording.
NOTICES = {
    "mit-text": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
        and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
        subject to the following conditions: The above copyright notice and this permission notice
        <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or
        substantial portions of the Software.""",
    "isc-text": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "bsd-text": """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met:""",
    "bsd-3-clause": """
        Neither the name of <<var>> nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission.""",
    "apache-2.0-notice": """
        Licensed under the Apache License, Version 2.0 <<beginOptional>>(the "License"); you may not use this file
        except in compliance with the License<<endOptional>>""",
    "gpl-notice": """
        is free software: you can redistribute it and/or modify it under the terms of the GNU
        <<beginOptional>>Lesser<<endOptional>> General Public License as published by the Free Software Foundation""",
    "gpl-3.0-mention": """
        licensed under the GNU General Public License<<beginOptional>>, version 3<<beginOptional>>.0<<endOptional>>
        <<endOptional>>""",
    "mit-mention": "<<beginOptional>>This software is<<endOptional>> released under the MIT License",
    "cc-by-nc-4.0-mention": "licensed under <<beginOptional>>a<<endOptional>> CC BY-NC 4.0 <<beginOptional>>license<<endOptional>>",
    "cc-by-4.0-mention": "licensed under <<beginOptional>>a<<endOptional>> CC BY 4.0 <<beginOptional>>license<<endOptional>>",
}
