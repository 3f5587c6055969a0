"""Which city and category a listing file covers, told from its folders and its name."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

#: Folders and file-name words that name neither a place nor a trade.
PLAIN_FOLDERS = {"google map data", "top cities", "uncategorized", "cleaned", "latest", "all_districts"}
PLAIN_WORDS = {"google", "maps", "data", "cleaned", "latest", "csv", "of", "in"}


def titled(text: str) -> str:
    return " ".join(text.replace("_", " ").split()).title()


def city_and_category(folders: list[str], file_name: str) -> tuple[str, str]:
    """City and category of one file; ``folders`` from the top down.

    A folder "City - Category" says both. Otherwise the folder that the file name repeats first is
    the category if the name begins with it, else the city, and the other words say the rest.
    """
    folders = [f for x in folders if (f := x.strip().lower()) and f not in PLAIN_FOLDERS and not f.startswith("cleaned_")]
    words = [w for w in re.split(r"[_ ]+", re.sub(r"\.csv$", "", file_name.strip().lower())) if w and w not in PLAIN_WORDS]
    matches = [(at, level) for level, folder in enumerate(folders)
               for at in [next((i for i, w in enumerate(words) if min(len(w), len(folder)) >= 3 and (folder in w or w in folder)), None)]
               if at is not None]
    if folders and " - " in folders[-1]:
        city, _, category = folders[-1].partition(" - ")
    elif matches:
        at, level = min(matches)
        if at == 0:
            parts, rest = re.split(r"[_ ]+", folders[level]), 0
            while rest < len(words) and any(p and p in words[rest] for p in parts):
                rest += 1
            category, city = folders[level], " ".join(words[rest:])
        else:
            city, category = folders[level], " ".join(words[:at])
    elif folders:
        city, category = folders[-1], " ".join(words)
    else:
        city, category = (" ".join(words[1:]), words[0]) if len(words) > 1 else (" ".join(words), "")
    city, category = titled(city) or "Unknown", titled(category)
    return city, category if category and category != city else "General"


def file_city_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """City and category of every CSV file in the drive that is not in the bin."""
    @F.pandas_udf("city string, category string")
    def resolve(path: pd.Series, folder: pd.Series, name: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([city_and_category([*(p or "").split("/"), f or ""], n) for p, f, n in zip(path, folder, name)],
                            columns=["city", "category"])

    files = read_table(spark, base_dir, "drive_files").where("NOT trashed AND lower(file_name) LIKE '%.csv'")
    return files.select("file_id", resolve("folder_path", "folder_name", "file_name").alias("found")).select("file_id", "found.*")
