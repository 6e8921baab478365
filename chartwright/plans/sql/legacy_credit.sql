-- An expression: the column credit with every glued "and" set free.
array_to_string(list_transform(string_split(credit, ' '), lambda word, i: if(
    i > 1 AND word[:3] IN ('and', 'And'),
    word[:3] || regexp_replace(word[4:], '[aA]nd', ' And', 'g'),
    regexp_replace(word, '[aA]nd', ' And', 'g')
)), ' ')
