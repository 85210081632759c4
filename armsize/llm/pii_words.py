"""Lexicons of positive and negative PII cues in English, German, French and Spanish.

Matches are only features weighted by the trained CRF; most names do not appear in any list.
"""

# Trigger words that typically precede PII.
TRIGGER_CUES = {
    "title": "mr mrs ms miss dr prof herr frau mme mlle monsieur madame sr sra señor señora",
    "greeting": "dear hello hi hallo liebe lieber bonjour hola estimado estimada",
    "closing": "regards sincerely grüße cordialement saludos atentamente",
    "name": "name surname author nachname heiße nom appelle nombre apellido llamo",
    "account": "username login nickname benutzername identifiant usuario",
    "credential": (
        "password passwd passphrase token secret apikey api_key passwort kennwort contraseña"
    ),
}

# Context words that appear next to person names or likely false positives.
CONTEXT_CUES = {
    "copula": "is ist est es",
    "mailbox": "info support sales admin contact office mail noreply help service team press",
    "speech": (
        "said says called wrote replied explained added agreed spoke argued complained smiled "
        "sagte schrieb erklärte dit écrit explique dijo escribió explicó"
    ),
    "meeting": "met thanked told ask asked phoned emailed married hired traf remercié conocí",
    "article": "the a an this our your der die das le la les el los",
    "place": "in at near into nach bei à dans en",
    "venue": (
        "street road avenue square park station airport university college school hospital church "
        "museum library hotel bank inc ltd gmbh group company foundation river island bay"
    ),
    "addressee": (
        "world customer customers user reader readers member guest friend friends colleagues sir "
        "madam everyone everybody folks all there welt kunde kunden monde client mundo cliente"
    ),
}

# Popular given names that are not also common words.
GIVEN_NAMES = """
    aaron adam ahmed aisha alan albert alberto alejandro alex alexander ali alice amanda amy ana
    andrea andreas andrew angela anna anne anthony antoine antonio barbara benjamin brian camille
    carlos carmen caroline catherine charles charlotte chloe chris christine christopher claire
    claudia daniel david deborah diana diego dieter edward elena elizabeth emily emma eric eva
    fatima felix fernando francisco françois gabriel george hannah hans helen henry ibrahim isabel
    isabelle ivan jacob jacques james jane jason javier jean jennifer jessica john jonathan jorge
    josé joseph joshua juan julia julie jürgen karen karl kate kevin klaus laura linda lisa louis
    lucas lucía luis lukas manuel margaret maria marie martin mary matthew michael michel michelle
    miguel mohammed monika nancy natalie nicolas nicole olga oliver olivia omar pablo patricia
    patrick paul pedro peter petra philippe pierre priya rachel rafael rahul rebecca richard robert
    ryan sabine samuel sandra sara sarah sofia sophie stefan stephanie stephen steven susan thomas
    tom ursula victoria wei william wolfgang yuki
"""

# Stop words, weekdays and months: common in any corpus, and often capitalised.
ORDINARY_WORDS = """
    about after again also although and any anyone are as be because before both but by can could
    did do each even every few finally first for from had has have he her here his how however i if
    it its just last later many maybe meanwhile more most my neither never next no nobody not
    nothing now of often on once one only or other people perhaps please police she since so some
    someone soon still such thanks that their then these they those though to today tomorrow until
    very was we well were what when where which while who why with yes yesterday yet you
    monday tuesday wednesday thursday friday saturday sunday
    january february march april may june july august september october november december
    aber als auch dann ein eine er gestern heute ich man mit niemand sie und wir
    alors avec elle et hier il ils je mais nous personne pour puis un une vous
    ayer con ella ellos hoy nadie para pero por una y yo
"""

CUES = {**TRIGGER_CUES, **CONTEXT_CUES, "given": GIVEN_NAMES}
