-- An expression: the column artist with duet and guest wording normalized.
regexp_replace(
    regexp_replace(artist, '(?i)(${space}a${space})?duet${space}with', '&'),
    '(?i)\((feat\.*[a-z]*|&|with)(.*?)\)(.*\z)', '\1\2\3'
)
