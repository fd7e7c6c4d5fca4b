"""Example search conditions, feed name and article ID used by the predefined queries."""

from feedsift.search.conditions import any_of, phrase, term

CYCLING_WORDS = ("bicycle", "bike", "cycling")
CYCLING = any_of(*map(term, CYCLING_WORDS))
ARTIFICIAL_INTELLIGENCE = term("AI") | (term("artificial") & term("intelligence"))
CLIMATE_CHANGE = phrase("climate change")

LARGEST_FEED = "Quillmere Gravel Post"
POPULAR_ARTICLE = "e220a8397b1dcdaf"

# Training cutoff (1 March 2025): the star model trains on earlier articles and scores later ones.
TRAINING_END = 1_740_787_200
