"""Common stop words: articles, conjunctions, prepositions, pronouns and auxiliary verbs."""

_STOP_WORDS_BY_LANGUAGE = {
    "en": "a an and are as at be by for from have in is it of on or that the this to was with",
    "de": "auf das dem den der die ein eine für im in ist mit nicht sich und von zu",
    "es": "con de del el en es la las los no para por que se su un una y",
    "fr": "avec dans de des du en est et la le les pas pour que qui un une",
}

STOP_WORDS = tuple(
    sorted(
        {word for words in _STOP_WORDS_BY_LANGUAGE.values() for word in words.split()}
    )
)
