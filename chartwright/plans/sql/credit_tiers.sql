-- An expression: the tiers of the column normalized, each as its sorted members.
[
    list_sort(regexp_split_to_array(
        regexp_replace(tier, '^${space}+|${space}+\z', '', 'g'),
        '(?i)${space}*[&/+,]${space}*|${space}x${space}'
    ))
    FOR tier IN regexp_split_to_array(
        normalized, '(?i)${space}feat\.*[a-z]*${space}|${space}with${space}|!-!'
    )
]
