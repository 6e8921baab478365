-- An expression: the names in the column artist.
string_split(regexp_replace(
    $normalized_credit,
    '(?i)${space}feat\.*[a-z]*${space}|${space}with${space}|${space}*[&/+,]${space}*'
        || '|${space}x${space}|${space}and${space}',
    '--', 'g'
), '--')
