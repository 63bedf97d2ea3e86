"""White space as byte-level BPE split patterns see it."""

#: The Unicode property White_Space, written for the inside of a regular expression's character class.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
