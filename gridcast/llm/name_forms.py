"""Name lists and Spark regex patterns for detecting and replacing personal names."""

FEMALE, MALE = "female", "male"

# Common given names, by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        FEMALE,
    ): "Alice Anna Camille Carmen Chloé Elena Elizabeth Emily Emma Giulia Hannah "
    "Ingrid Isabel Jane Jennifer Julia Laura Linda Lucía Maria Marie Mary Olivia Sarah Sophie "
    "Susan",
    (
        "Latin",
        MALE,
    ): "Antoine Carlos Daniel David Diego François George Hans James Javier John "
    "José Juan Jürgen Klaus Luca Marco Michael Paul Peter Pierre Richard Robert Thomas William",
    (
        "Cyrillic",
        FEMALE,
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "Cyrillic",
        MALE,
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("Greek", FEMALE): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    ("Greek", MALE): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης",
}

# Less common given names, used as surrogates until the pool is exhausted.
SURROGATE_GIVEN_NAMES = {
    (
        "Latin",
        FEMALE,
    ): "Adela Beatrice Cecilia Delia Edith Flora Greta Harriet Imogen Judith "
    "Leonora Matilda Nadia Ottilie Petra Rosalind Sabine Thea Ursula Viola Wanda Yvonne",
    (
        "Latin",
        MALE,
    ): "Albert Bruno Conrad Dominic Edmund Felix Gregor Hugo Ivor Jasper Leopold "
    "Magnus Norbert Oscar Quentin Rupert Silas Tobias Ulrich Victor Walter Xavier",
    (
        "Cyrillic",
        FEMALE,
    ): "Валентина Варвара Вероника Галина Зинаида Лариса Лидия Тамара",
    ("Cyrillic", MALE): "Аркадий Борис Валерий Геннадий Григорий Леонид Степан Тимофей",
    ("Greek", FEMALE): "Αθηνά Δανάη Ειρήνη Ιωάννα Καλλιόπη Χριστίνα",
    ("Greek", MALE): "Ανδρέας Θεόδωρος Μιχάλης Πέτρος Σπύρος Στέφανος",
    ("Arabic", FEMALE): "أمينة جميلة خديجة زينب سلمى سميرة ليلى نادية",
    ("Arabic", MALE): "إبراهيم جمال خالد سمير طارق فيصل كريم يوسف",
    ("Han", FEMALE): "秀英 桂兰 美玲 丽娟 淑芬 雅婷 静怡 春梅",
    ("Han", MALE): "建国 志强 俊杰 国栋 浩然 永刚 德明 振华",
}

# Gender-specific suffixes for synthetic given names.
GIVEN_NAME_ENDINGS = {
    ("Latin", FEMALE): "na",
    ("Latin", MALE): "mund",
    ("Cyrillic", FEMALE): "на",
    ("Cyrillic", MALE): "мир",
    ("Greek", FEMALE): "να",
    ("Greek", MALE): "νος",
    ("Arabic", FEMALE): "ة",
    ("Han", FEMALE): "娟",
    ("Han", MALE): "刚",
}

# Suffixes that classify a given name as female when there is no other gender signal.
FEMALE_ENDING = "(?:[aаяαάηήة]|ine|ette|elle|een|lyn|اء|[娟娜婷丽玲芳梅兰英])$"

# Gender-specific surname suffixes. The suffix is preserved; only the stem is treated as an entity.
SURNAME_ENDING = "(?:[оеё]ва?|ина?|ск(?:ий|ая)|ος|ου|ης|sk[ia]|ová)?"

# Common Chinese surnames that rarely occur as standalone words: simplified, then traditional.
HAN_SURNAMES = (
    "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗郑梁谢宋唐许韩邓冯曹彭"
    "張劉陳楊黃趙吳孫馬羅鄭謝許韓鄧馮"
)

# Titles that precede a name, titles that follow a Chinese name, and labels that introduce one.
TITLE = r"(?:Mrs?|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Mlle|Sra?|Señora?|[Гг]-(?:н|жа))\.? "
ARABIC_TITLE = "(?:(?:السيد|الدكتور|الأستاذ)ة?|الآنسة) "
HAN_TITLE = "(?:先生|女士|小姐|博士|教授)"
HAN_LABEL = "(?:(?:姓名|联系人|聯絡人|作者)[:：] ?|我叫)"

# Gender-specific titles, anchored to the start or end of a mention.
FEMALE_TITLE = (
    r"^(?:Mrs|Ms|Miss|Frau|Mme|Mlle|Sra|Señora|[Гг]-жа|ال\p{L}+ة)\.? |(?:女士|小姐)$"
)
MALE_TITLE = r"^(?:Mr|Herr|Sr|Señor|[Гг]-н|السيد|الدكتور|الأستاذ)\.? |先生$"

# Arabic stop words that often follow a name but are not part of it.
_ARABIC_PARTICLES = "في|من|إلى|على|عن|مع|أن|إن|هو|هي|قال|قالت|كان|كانت|الذي|التي"

CAPITALISED_WORD = r"\p{Lu}\p{L}*+(?:[-'’]\p{Lu}\p{L}*+)*+(?<=\p{Ll})"
ARABIC_WORD = rf"(?!(?:{_ARABIC_PARTICLES})(?!\p{{L}}))[\u0621-\u064A]{{2,}}+"
HAN_GIVEN_NAME = rf"(?![{HAN_SURNAMES}])(?:(?!{HAN_TITLE})\p{{IsHan}}){{1,2}}"
