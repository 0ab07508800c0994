from datetime import date, datetime, timedelta

from pyspark.sql.functions import col

from ledgermill.functions import dates
from ledgermill.operators.frames import literal_table
from tests.support import assert_rows, settings

INVALID_DATES = [
    *[
        None,
        "",
        "pending",
        "2023-02-29",
        "2024-04-31",
        "2024-13-01",
        "0000-01-01",
        "2024",
        "2024-1-5",
        "20240105",
    ],
    *[
        " 2024-01-05",
        "2024-01-05 ",
        "2024-01-05\n",
        "2024-01-05 00:00:00",
        "+024-01-05",
        "２０２４-01-05",
    ],
]


def test_only_exact_real_days_are_parsed(spark):
    days = [
        date(2024, 2, 29),
        date(1970, 1, 1),
        date(1582, 10, 10),
        date(999, 12, 31),
        date(9999, 12, 31),
    ]
    expected = [(day.isoformat(), day, day.isoformat()[:7]) for day in days] + [
        (text, None, None) for text in INVALID_DATES
    ]
    texts = literal_table(spark, [row[:1] for row in expected], "text string")
    assert_rows(
        texts.withColumns(
            {"day": dates.parse_date("text"), "month": dates.parse_month("text")}
        ),
        expected,
    )


def test_week_numbers_around_new_year(spark):
    expected = [
        (date(2023, 1, 1), 1, 1),
        (date(2023, 1, 2), -50, 2),
        (date(2023, 1, 31), -46, 6),
        (date(2021, 1, 4), -51, 2),
        (date(2024, 12, 29), 5, 5),
        (date(2024, 12, 30), -46, 6),
    ]
    days = literal_table(spark, [row[:1] for row in expected], "day date")
    assert_rows(
        days.withColumns(
            {"iso": dates.week_number("day"), "calendar": dates.calendar_week("day")}
        ),
        expected,
    )


def test_calendar_functions_agree_with_python_on_every_day_of_eight_years(spark):
    def described(day: date) -> tuple:
        later_mondays = sum(
            day.replace(day=number).weekday() == 0 for number in range(2, day.day + 1)
        )
        return (
            day,
            day - timedelta(days=day.weekday()),
            day.isocalendar().year,
            1 + later_mondays,
            f"{day:%Y-%m}",
        )

    days = [date(2019, 1, 1) + timedelta(days=number) for number in range(8 * 365)]
    functions = [dates.week_start, dates.iso_year, dates.calendar_week, dates.month_of]
    columns = {function.__name__: function("day") for function in functions}
    assert_rows(
        literal_table(spark, zip(days), "day date").withColumns(columns),
        map(described, days),
    )


def test_clock_changes_of_the_session_zone_move_nothing(spark):
    # In São Paulo, 2018-11-04 began at one o'clock.
    row = ("2018-11-04", datetime(2018, 11, 4, 0, 59, 59, 999999))
    with settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        computed = literal_table(
            spark, [row], "text string, moment timestamp_ntz"
        ).select(
            dates.parse_date_as_timestamp("text").alias("midnight"),
            dates.hour_start(col("moment")).alias("hour"),
        )
        assert_rows(computed, [(datetime(2018, 11, 4), datetime(2018, 11, 4))])
