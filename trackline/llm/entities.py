"""Finding personal data in text and making surrogates of the same kind and form."""

from __future__ import annotations

import hashlib
import hmac
import random
import re
from collections import defaultdict
from collections.abc import Collection, Iterator

# Given names by gender and script; each is replaced by another of its own row.
GIVEN_NAMES = {
    ("f", "latin"): """
        Abigail Adela Adele Agathe Agnes Aisha Alba Alexandra Alice Alicia Alina Aline Amalia Amanda Amber Amelia Amelie Amy
        Amélie Ana Anastasia Anaïs Andrea Angela Angelika Anja Anke Ann Anna Anne Annette Annika Antje Antonia Ashley Astrid
        Aurora Aurélie Ava Barbara Beate Beatrice Beatriz Bettina Betty Birgit Brenda Brigitte Britta Camila Camille Carina
        Carla Carmen Carol Carolina Caroline Catalina Catherine Celia Chantal Charlotte Chiara Chloe Chloé Christa Christiane
        Christina Christine Cindy Claire Clara Claudia Clémence Concepción Consuelo Cornelia Cristina Cynthia Cécile Céline
        Dagmar Daniela Deborah Debra Denise Diana Diane Dolores Donna Doris Dorothea Dorothy Edith Eleanor Elena Elisa
        Elisabeth Elise Elizabeth Elke Ella Ellen Elsa Emilia Emily Emma Erika Estelle Esther Eugenia Eva Evelyn Fabienne
        Fatima Fernanda Florence Franziska Françoise Frida Friederike Gabriela Gabriele Gabrielle Geneviève Gertrud Gisela
        Gloria Grace Greta Guadalupe Gudrun Hanna Hannah Hannelore Heather Heidi Heike Helen Helena Helene Helga Henriette
        Hilda Hildegard Hélène Ida Ilse Ines Inge Ingrid Inés Irene Iris Irma Isabel Isabella Isabelle Jacqueline Jana Jane
        Janet Janice Jasmin Jeanne Jennifer Jessica Jill Joan Joana Johanna Josefa Josephine Joséphine Joyce Juana Judith Judy
        Julia Julie Juliette Jutta Karen Karin Karla Katharina Katherine Kathleen Kathrin Katja Katrin Kelly Kerstin Kim
        Kimberly Kristin Lara Laura Laure Lauren Lea Lena Leonie Leticia Lieselotte Lina Linda Lisa Lola Lorena Louise Lourdes
        Lucia Lucie Lucy Lucía Luisa Luise Lydia Léa Madeleine Magdalena Manon Manuela Margaret Margarete Margarita Margaux
        Margot Maria Marie Marina Marion Marlene Marta Martha Martina Martine Mary María Mathilde Megan Melanie Melissa
        Mercedes Mia Michaela Michelle Miriam Monica Monika Monique Montserrat Mélanie Mónica Nadia Nadine Nancy Natalia
        Natalie Nathalie Nicole Nina Noelia Nora Odile Olga Olivia Pamela Patricia Paula Pauline Petra Pilar Priya Rachel
        Ramona Raquel Rebecca Regina Renata Renate Rita Rocío Rosa Rosario Rosemarie Ruth Sabine Sabrina Samantha Sandra Sara
        Sarah Silke Silvia Simone Sofia Sofía Solène Sonia Sonja Sophie Stefanie Stella Stephanie Stéphanie Susan Susana
        Susanne Suzanne Svenja Sylvia Sylvie Tamara Tanja Teresa Theresa Thérèse Tina Ursula Ute Valentina Valeria Valérie
        Vanessa Vera Veronika Verónica Victoria Viktoria Virginia Virginie Véronique Waltraud Wendy Yolanda Yvonne Zoe Zoé
        Élise Élodie Émilie
    """.split(),
    ("m", "latin"): """
        Aaron Achim Adam Adrian Adrien Ahmed Alain Alan Albert Alberto Alejandro Alex Alexander Alexandre Alfonso Alfred
        Alfredo Ali Alvaro Anders Andreas Andrew André Andrés Angelo Anthony Antoine Anton Antonio Armin Arnaud Arne Arthur
        Arturo Axel Baptiste Bastian Ben Benjamin Benoît Bernard Bernd Bernhard Bertrand Björn Boris Bradley Brandon Brian
        Bruce Bruno Bryan Camilo Carl Carlos Carsten Charles Christian Christoph Christophe Christopher Claude Clemens Clément
        Colin Craig Cristian Cédric Damien Daniel Daniele David Dennis Derek Detlef Didier Diego Dieter Dietmar Dirk Dominik
        Dominique Donald Douglas Dylan Edgar Eduardo Edward Emil Emilio Emmanuel Enrique Eric Erich Erik Ernesto Ernst Esteban
        Ethan Eugen Fabian Fabien Federico Felipe Felix Fernando Florian Francis Francisco Franck Frank Franz François Fred
        Friedrich Fritz Frédéric Gabriel Gary Gaspard Geoffrey Georg George Georges Gerald Gerardo Gerd Gerhard Gilles
        Giovanni Gonzalo Gordon Gregor Gregory Grégoire Guido Guillaume Guillermo Gunther Gustav Gustavo Gérard Günter Günther
        Hans Harald Harold Harry Hartmut Hassan Hector Heiko Heiner Heinrich Heinz Helmut Henri Henrik Henry Herbert Hermann
        Hervé Holger Horst Hubert Hugo Héctor Ian Ibrahim Ignacio Ingo Isaac Ivan Iván Jack Jacob Jacques Jaime Jakob James
        Jan Jason Javier Jean Jeffrey Jens Jeremy Jesús Joachim Joaquín Joe Joel Johann Johannes John Jonas Jonathan Jordan
        Jorge Jose Josef Joseph Joshua José Joël Juan Jules Julian Julien Julio Justin Jérôme Jörg Jürgen Kai Karim Karl
        Karsten Keith Kenneth Kevin Kilian Klaus Konrad Konstantin Kurt Kyle Larry Lars Laurent Lawrence Leo Leon Leonard
        Leonardo Liam Logan Lorenzo Lothar Louis Luc Luca Lucas Lucien Ludwig Luis Lukas Lutz Léo Manfred Manuel Marc Marcel
        Marco Marcos Marcus Mario Mark Markus Martin Marvin Mateo Mathieu Mathis Matteo Matthew Matthias Matthieu Maurice Max
        Maxime Maximilian Michael Michel Miguel Mohamed Mohammed Moritz Nathan Nicholas Nico Nicolas Nicolás Niklas Nikolaus
        Nils Noah Norbert Olaf Oliver Olivier Omar Oscar Otto Pablo Pascal Patrick Paul Pedro Peter Philip Philipp Philippe
        Pierre Quentin Rafael Rainer Ralf Ralph Ramón Raphaël Raymond Raúl Reinhard René Ricardo Richard Robert Roberto
        Rodrigo Roger Roland Rolf Romain Roman Ronald Rubén Rudolf Russell Ryan Rémi Rüdiger Salvador Samuel Santiago Scott
        Sean Sebastian Sebastián Serge Sergio Siegfried Simon Stefan Stephan Stephen Steve Steven Stuart Stéphane Sven Sylvain
        Sébastien Theo Theodor Thibault Thierry Thomas Thorsten Théo Tim Timothy Tobias Tom Tomás Torsten Travis Udo Ulrich
        Uwe Valentin Vicente Victor Vincent Volker Walter Werner Wilhelm William Wolfgang Xavier Yann Yannick Yves Zachary
        Álvaro Étienne
    """.split(),
    ("f", "cyrillic"): """
        Александра Алина Алла Анастасия Ангелина Анна Антонина Валентина Валерия Вера Вероника Виктория Галина Дарья Диана
        Евгения Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Кира Кристина Ксения Лариса Лидия Любовь Людмила
        Маргарита Марина Мария Надежда Наталия Наталья Нина Оксана Ольга Полина Раиса Светлана София Софья Тамара Татьяна
        Ульяна Юлия Яна
    """.split(),
    ("m", "cyrillic"): """
        Александр Алексей Анатолий Андрей Антон Аркадий Артур Артём Богдан Борис Вадим Валентин Валерий Василий Виктор Виталий
        Владимир Владислав Всеволод Вячеслав Геннадий Георгий Глеб Григорий Даниил Денис Дмитрий Евгений Егор Захар Иван Игорь
        Илья Кирилл Константин Леонид Максим Марк Матвей Михаил Никита Николай Олег Павел Пётр Роман Руслан Семён Сергей
        Станислав Степан Тимофей Фёдор Юрий Яков Ярослав
    """.split(),
}
TITLES = set("Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra Господин Госпожа".split())
_KIND_OF_NAME = {name: f"given_{g}_{s}" for (g, s), names in GIVEN_NAMES.items() for name in names}
_SYLLABLES = {
    "latin": "bar ben cor dal den far gar hol kar lan len lin mar mel nor per ral rin san sel tam ter tor val ver wal wen win".split(),
    "cyrillic": "бар вал вер гор дан зар кар кол лан лев мар мир нар пол род сав сел тар тим фед".split(),
}

_UPPER = "".join(c for c in map(chr, [*range(0x41, 0x250), *range(0x400, 0x530), *range(0x1E00, 0x1F00)]) if c.isupper())
# A word with a capital, of any Latin or Cyrillic letters: Keller, McDonald, O'Brien, KELLER. Starting with
# the letter itself lets the search skip all others quickly.
_CAPITALISED = rf"[{_UPPER}](?<!\w.)(?:['\u2019][{_UPPER}])?[^\W\d_]+\b"
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")
_CARD = re.compile(r"(?<![\d.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\d)")
_GAP = r"[ \u00a0\u202f.-]"
_PHONE = re.compile(
    "(?:"
    # With the country's code: +1 (212) 555-0123, +33 6 12 34 56 78, 0049 170 1234567.
    rf"(?:\+|(?<![\w.,-])00(?=[1-9](?:{_GAP}?\d){{8}}))\d{{1,3}}{_GAP}?(?:\(\d{{1,4}}\){_GAP}?)?(?:\d{_GAP})?\d{{2,4}}(?:{_GAP}?\d{{2,4}}){{1,4}}"
    # Three, three and four digits: (212) 555-0123, 212-555-0123.
    rf"|\(\d{{3}}\)[ ]?\d{{3}}[ .-]\d{{4}}|(?<![\w.,-])\d{{3}}(?P<a>{_GAP})\d{{3}}(?P=a)\d{{4}}"
    # Pairs after a zero: 06 12 34 56 78.
    rf"|(?<![\w.,-])0[1-9](?P<b>{_GAP}?)\d\d(?:(?P=b)\d\d){{3}}"
    # An area code with a zero: 0170 1234567, (030) 123456, 030/12 34 56, 01701234567.
    r"|(?<![\w.,-])(?=(?:[ ()/-]{0,3}\d){9})(?:\(0[1-9]\d{1,3}\)[ ]?|0[1-9]\d{1,3}(?:[ ]?[/-][ ]?|[ ]))\d{2,8}(?:[ -]\d{2,4}){0,3}"
    r"|(?<![\w.,-])0[1-9]\d{9}"
    # Nine digits without a zero: 612 345 678, 612 34 56 78.
    r"|(?<![\w.,-])(?<!\d[ ])[6-9]\d\d(?P<c>[ -])(?:\d{3}(?P=c)\d{3}|\d\d(?P=c)\d\d(?P=c)\d\d)(?![ ]\d)"
    r")(?![.-]?\d)"
)
_IP = re.compile(r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)")
_WORD = re.compile(_CAPITALISED)
_WORDS = re.compile(rf"({_CAPITALISED})(?=(\.?[ ]|-)({_CAPITALISED})(?:([ -])({_CAPITALISED}))?)")
_BEFORE_NAMES = {form for word in [*TITLES, *_KIND_OF_NAME] for form in (word, word.upper())}

Mention = tuple[int, int, str, str]


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def mentions(text: str, names: Collection[str] | None = None) -> Iterator[Mention]:
    """Start, end, kind and canonical value of each mention in order, without overlaps.

    Each word of ``names`` is a mention wherever the text has it, in capitals too; by default
    these are all the words that ``names_in`` finds possible.
    """
    names = names_in(text) if names is None else names
    at = 0
    for mention in [*_numbers_and_addresses(text), None]:
        if names:
            for m in _WORD.finditer(text, at, mention[0] if mention else len(text)):
                if (name := _canonical(m[0])) in names:
                    yield m.start(), m.end(), _KIND_OF_NAME.get(name) or f"surname_{'cyrillic' if name[0] >= 'Ѐ' else 'latin'}", name
        if mention:
            yield mention
            at = mention[1]


def _numbers_and_addresses(text: str) -> Iterator[Mention]:
    found = []
    if "@" in text:
        found += [(m.start(), m.end(), "email", m[0].lower()) for m in _EMAIL.finditer(text)]
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        for m in pattern.finditer(text):
            found.append((m.start(), m.end(), kind, m[0] if kind == "ip" else re.sub(r"\D", "", m[0])))
    end = 0
    # Of mentions that start together the longest counts.
    for mention in sorted(found, key=lambda m: (m[0], -m[1], m[2])):
        if mention[0] >= end:
            yield mention
            end = mention[1]


def names_in(text: str) -> dict[str, set[str]]:
    """The words of possible names in a text, each with what speaks for it.

    That is an empty string where a title or a second given name shows a name, and the word
    after a given name where all depends on that word being a surname: Anna Keller, but Max Value.
    """
    found = defaultdict(set)
    for first, gap, second, next_gap, third in _WORDS.findall(text):
        if first not in _BEFORE_NAMES:
            continue
        first_name, name, next_name = _canonical(first), _canonical(second), _canonical(third)
        if name in TITLES or name == first_name:
            continue
        if first_name in TITLES:
            # DR KELLER has a title, DR Kongo none.
            if gap != "-" and first.isupper() <= second.isupper():
                found[name].add("")
                if next_name and (next_gap == "-" or name in _KIND_OF_NAME):
                    found[next_name].add("")
        elif name in _KIND_OF_NAME and gap in (" ", "-"):
            found[first_name].add("")
            found[name].add("")
        elif gap == " ":
            for word in (first_name, name, next_name if next_gap == "-" else name):
                found[word].add(name)
    return found


def _canonical(name: str) -> str:
    """One form for all ways to write a name: KELLER as Keller, McDonald as Mcdonald."""
    return name.title().replace("\u2019", "'")


def surrogate(kind: str, value: str, attempt: int, secret: bytes) -> str:
    """A value of the same kind, fixed by the secret; further attempts give other values."""
    chance = random.Random(hmac.digest(secret, f"{kind}\0{value}\0{attempt}".encode(), hashlib.sha256))
    if kind == "email":
        local = "".join(_same_class(c, chance) for c in value.partition("@")[0])
        return f"{local}@{''.join(chance.choices('abcdefghijklmnopqrstuvwxyz', k=8 + attempt))}.example"
    if kind == "ip":
        # Addresses from 240 up are reserved and belong to nobody.
        return ".".join(map(str, [chance.randint(240, 254), *(chance.randint(0, 255) for _ in range(3))]))
    if kind == "card":
        body = value[0] + "".join(chance.choices("0123456789", k=len(value) - 2))
        last = next(d for d in "0123456789" if passes_luhn(body + d))
        return body + (last if passes_luhn(value) else str((int(last) + 1) % 10))
    if kind == "phone":
        kept = max(1, len(value) - 9)
        return value[:kept] + "".join(chance.choices("0123456789", k=len(value) - kept))
    if kind.startswith("given"):
        # A keyed rotation of the shuffled row: names stay apart and none keeps its own.
        _, gender, script = kind.split("_")
        row = list(GIVEN_NAMES[gender, script])
        random.Random(hmac.digest(secret, kind.encode(), hashlib.sha256)).shuffle(row)
        return row[(row.index(value) + 1) % len(row)]
    script = kind.split("_")[1]
    ending = next((e for e in ("ова", "ева", "ов", "ев", "ская", "ский") if value.endswith(e)), "")
    prefix = value[: value.find("'") + 1]
    return prefix + "".join(chance.choices(_SYLLABLES[script], k=3 + attempt)).capitalize() + ending


def _same_class(character: str, chance: random.Random) -> str:
    if character.isdigit():
        return chance.choice("0123456789")
    return chance.choice("abcdefghijklmnopqrstuvwxyz") if character.isalpha() else character


def in_form_of(mention: str, kind: str, value: str) -> str:
    """Write a surrogate as the mention was: its punctuation between digits, its upper case."""
    if kind in ("phone", "card"):
        digits = iter(value)
        return "".join(next(digits) if c.isdigit() else c for c in mention)
    return value.upper() if mention.isupper() else value
