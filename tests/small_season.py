"""A synthetic four-match season, small enough to compute every expected table by hand."""


def pair(home, away):
    return {"home": home, "away": away}


def card(player, time):
    return {"player": player, "position": "FW", "number": "9", "time": time}


def scorer(player, *minutes):
    return {"player": player, "gols": list(minutes)}


def stat(name, home, away):
    return {"home": home, "stat": name, "away": away}


SEASON = {
    "1": [
        {
            "clubs": pair("Alfa", "Beta"),
            "goals": pair("2", "1"),
            "date": "13/04/24",
            "stadium": "Arena Um",
            "coach": pair("A. Um", "B. Dois"),
            "goalsPlayer": pair(
                [scorer("Ana", "10'", "45+2'")], [scorer("Bia", "72'")]
            ),
            "cards": pair(
                {"yellow": [card("Ana", "30'")], "red": []},
                {"yellow": [card("Bia", "50'")], "red": [card("Bruno", "88'")]},
            ),
            "stats": [stat("Shots", "8", "21"), stat("Possession", "40%", "60%")],
            "referee": {"name": "R. Quatro", "video": True},
        },
        {
            "clubs": pair("Gama", "Zeta"),
            "goals": pair(0, "0"),
            "date": "14/04/2024",
            "stadium": "",
            "coach": "",
            "cards": [],
            "goalsPlayer": "",
            "stats": {},
        },
    ],
    "2a Rodada": [
        {
            "clubs": pair("Beta", "Gama"),
            "goals": pair("1", "1"),
            "date": "20/04/24",
            "stadium": "arena um ",
            "coach": pair("B. Dois", "G. Tres"),
            "goalsPlayer": pair([scorer("Bia", "91'")], [scorer("Gil", "15'")]),
            "stats": [stat("Shots", "11", ""), stat("Possession", "50,5%", "49,5%")],
        },
        {
            "clubs": pair("Zeta", "Alfa"),
            "goals": None,
            "date": "31/02/24",
            "stadium": "Campo Dois",
            "coach": pair("", "A. Um"),
        },
    ],
    "notes": "not a list, so skipped",
}
