"""Golden film rows shared by the tests, as raw JSON lines."""

import json

# Invented film objects (not real titles) covering dirty values and every label threshold.
GOLDEN = [
    dict(imdbID="t01", Title="Alpha", Year="1972", Runtime="175 min", Genre="Crime, Drama", Director="Ash",
         imdbRating="9.2", imdbVotes="1,995,567", Metascore="100", BoxOffice="$136,381,073"),
    dict(imdbID="t02", Title="Bravo", Year="1969", Runtime="90 min", Genre="Drama", Director="Ash",
         imdbRating="8.5", imdbVotes="1,000,000", Metascore="N/A", BoxOffice="N/A"),
    dict(imdbID="t03", Title="Cedar", Year="1970", Runtime="100 min", Genre="Crime, Drama, War", Director="Ash, Bo",
         imdbRating="7.5", imdbVotes="500,000", Metascore="70", BoxOffice="$1,005,000"),
    dict(imdbID="t04", Title="Delta", Year="1989", Runtime="N/A", Genre="N/A", Director="N/A",
         imdbRating="6.5", imdbVotes="100,000", Metascore=None, BoxOffice=None),
    dict(imdbID="t05", Title="Ember", Year="1990", Runtime="121 min", Genre="Drama", Director="N/A",
         imdbRating="5.0", imdbVotes="99,999", Metascore="41", BoxOffice="$2,500,000,000"),
    dict(imdbID="t06", Title="Fjord", Year="2009", Runtime="1 h 30 min", Genre=None, Director=None,
         imdbRating="4.9", imdbVotes="N/A", Metascore="12", BoxOffice="£500"),
    dict(imdbID="t07", Title="Grove", Year="2010", Runtime="60 min", Genre="Action,Comedy", Director="Bo",
         imdbRating="8.4", imdbVotes="999,999", Metascore="88", BoxOffice="$0"),
    dict(imdbID="t08", Title="Haven", Year="2008–2013", Runtime="45 min", Genre="Drama", Director="Bo",
         imdbRating="9.5", imdbVotes="10", Metascore="N/A", BoxOffice="N/A"),
    dict(imdbID="t09", Title="Inlet", Year="2001", Runtime="95 min", Genre="Drama", Director="Bo",
         imdbRating="N/A", imdbVotes="10", Metascore="N/A", BoxOffice="N/A"),
    dict(imdbID="t10", Title=None, Year="2001", Runtime="95 min", Genre="Drama", Director="Bo",
         imdbRating="7.0", imdbVotes="10", Metascore="N/A", BoxOffice="N/A"),
]

EXPECTED = {
    # imdb_id: (year, runtime, rating, votes, metascore, box, decade, hours, genre_count, primary, category, tier, era)
    "t01": (1972, 175, 9.2, 1995567, 100, 136381073.0, 1970, 2.92, 2, "Crime", "Masterpiece", "Very Popular", "Vintage"),
    "t02": (1969, 90, 8.5, 1000000, None, None, 1960, 1.5, 1, "Drama", "Masterpiece", "Very Popular", "Classic"),
    "t03": (1970, 100, 7.5, 500000, 70, 1005000.0, 1970, 1.67, 3, "Crime", "Great", "Popular", "Vintage"),
    "t04": (1989, None, 6.5, 100000, None, None, 1980, None, 1, "N/A", "Good", "Known", "Vintage"),
    "t05": (1990, 121, 5.0, 99999, 41, 2500000000.0, 1990, 2.02, 1, "Drama", "Average", "Niche", "Modern"),
    "t06": (2009, None, 4.9, None, 12, None, 2000, None, None, None, "Below Average", "Niche", "Modern"),
    "t07": (2010, 60, 8.4, 999999, 88, 0.0, 2010, 1.0, 1, "Action,Comedy", "Great", "Popular", "Contemporary"),
}



def golden_lines(spark):
    lines = [(i, json.dumps(g, ensure_ascii=False)) for i, g in enumerate(GOLDEN)]
    return spark.createDataFrame(lines, "record_id long, line string")
