"""Hand-annotated texts with person names in brackets. All people and events are fictional."""

import re

CAPITALISED = [
    "[John Smith] called. [Smith] said he lives in Leeds.",
    "The lease was signed by [Maria Okonkwo] last spring. [Okonkwo] has since moved to Bristol.",
    "Dr. [Keller] saw the patient on Monday. The [Kellers] left early, and [Keler] sent a note.",
    "[Tendai Mutasa] wrote to the council twice. Nobody at City Hall answered [Mutasa].",
    "Yesterday we met [Siobhan Gallagher] at the Royal Museum. [Galagher] knows the curator.",
    "Our keeper [Pablo Ferreira] saved two penalties. Without [Ferreira], United would have lost.",
    "[Sarah] and [Thomas Lindqvist] drove from Oslo to Bergen. [LINDQVIST] paid for the ferry.",
    "The report blames the night shift. [Harrington] complained, and [Harington] was right.",
    "Dear [Ngozi],\nThe parcel left our depot in Hamburg today.\nRegards,\n[Piet Vandenberg]",
    "Gestern hat [Petra Zimmermann] den Vertrag unterschrieben. [Zimmermanns] Büro ist in Köln.",
    "[Claire Dubois] habite à Lyon. Selon [Dubois], le marché ouvre le samedi.",
    "La señora [Quintero] llegó tarde. [Miguel Ángel] esperó a [Quintero] en Sevilla.",
    "Please ask [Yusuf] about the invoice. [Yusuf] is back on Friday.",
    "The prize went to [Oksana Hrytsenko] for her work on soil. [Hrytsenko] teaches in Lviv.",
    "[Rebecca Thornton-Hale] chairs the board of Northwind Group, which owns the Harbour Hotel.",
    "In March, [Kevin Oyelaran] joined us from Victoria University. [Oyelaran] runs the lab.",
    "[Whitfield] scored twice before the break and was booked after it.",
    "My name is [Halvard]. I bought the printer in December, and Windows cannot find it.",
]
LOWER_CASE = [
    "lol i met [peter kowalski] at the gym, [kowalski] is huge now",
    "[emma larsen] said she would bring the cake",
    "can you ask [david] to close the window",
    "Mr. [Abernathy] is on leave, so do not wait for [abernathy] today.",
    "gave the keys to [bronwyn] this morning",
    "[okafor] and [lindgren] are both off sick",
]
WITHOUT_NAMES = [
    "Hello World",
    "Dear Customer, your order has shipped. Dear Sir or Madam, please reply by Friday.",
    "Write to the@example.org. The office is closed. The key is under the mat.",
    "The Supreme Court said nothing. Police said the road near Lake Geneva is closed.",
    "Hi Everyone, the Spring Sale starts at Victoria Station in London on Monday.",
    "Python and Apache Spark run on Linux. Install Java first, then open the Settings menu.",
    "Die Stadt liegt am Rhein. Im Sommer kommen viele Gäste mit dem Schiff nach Bonn.",
]


def scores(annotated_texts, tagger):
    """Count word-level true positives, false positives and false negatives for name tagging."""
    true_positives = false_positives = false_negatives = 0
    for annotated_text in annotated_texts:
        parts = re.split(r"[\[\]]", annotated_text)
        is_name = [i % 2 == 1 for i, part in enumerate(parts) for _ in part]
        (spans,) = tagger.spans(["".join(parts)])
        for word in re.finditer(r"\w+", "".join(parts)):
            is_tagged = any(
                kind == "name" and start <= word.start() < end
                for kind, start, end in spans
            )
            true_positives += is_tagged and is_name[word.start()]
            false_positives += is_tagged and not is_name[word.start()]
            false_negatives += is_name[word.start()] and not is_tagged
    return true_positives, false_positives, false_negatives
