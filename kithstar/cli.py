"""Command-line interface with one subcommand per job, plus `query` for predefined queries."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from kithstar import schemas
from kithstar.jobs import (
    duplicates,
    friend_updates,
    friends,
    moderation,
    ratings,
    review_updates,
    transfer,
)
from kithstar.learning import categories, links, offsets, recommender, segments
from kithstar.plans.catalog import all_queries
from kithstar.session import build_session
from kithstar.sources.tables import stream_files
from kithstar.sources.text import read_businesses, read_reviews
from kithstar.streaming import feed as feed_streams
from kithstar.streaming import friends as friend_streams
from kithstar.streaming import reviews as review_streams
from kithstar.streaming.sinks import OutputConfig, StreamJob


@dataclass(frozen=True)
class CliArgument:
    """A positional argument and the loader that converts its string value into a job input."""

    name: str
    help: str
    load: Callable[[SparkSession, str], Any] = lambda _, value: value
    choices: Sequence[str] | None = None


class CliCommand:
    """A job function and its positional arguments. The job's docstring is used as help text."""

    def __init__(self, job: Callable[..., Any], *arguments: CliArgument):
        self.job, self.arguments = job, arguments
        self.parameters = inspect.signature(job).parameters

    def describe(self, parser: argparse.ArgumentParser) -> None:
        """Add this command's arguments and options to the parser."""
        for argument in self.arguments:
            parser.add_argument(
                argument.name,
                metavar=argument.name,
                help=argument.help,
                choices=argument.choices,
            )
        for name, parameter in self.parameters.items():
            if name in _OPTIONS:
                flag = "--" + name.replace("_", "-")
                parser.add_argument(flag, default=parameter.default, **_OPTIONS[name])
        if _STREAM_OUTPUT_ARG in self.arguments:
            parser.add_argument(
                "--interval", help='keep running, with a batch every "1 minute"'
            )

    def run(self, spark: SparkSession, parsed_args: dict[str, Any]) -> None:
        """Run the job and block until it finishes."""
        job_args = [spark] if "spark" in self.parameters else []
        for argument in self.arguments:
            value = argument.load(spark, parsed_args[argument.name])
            job_args.append(
                OutputConfig(value, parsed_args["interval"])
                if argument is _STREAM_OUTPUT_ARG
                else value
            )
        result = self.job(
            *job_args,
            **{name: parsed_args[name] for name in _OPTIONS if name in parsed_args},
        )
        if isinstance(result, StreamJob):
            result.finish()


def _table_argument(name: str) -> CliArgument:
    def load(spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(path)

    return CliArgument(name, f"Parquet table ({schemas.TABLE_SCHEMAS[name]})", load)


def _stream_argument(name: str) -> CliArgument:
    load = partial(stream_files, name=name)
    return CliArgument(
        name,
        f"folder in which Parquet files arrive ({schemas.TABLE_SCHEMAS[name]})",
        load,
    )


def _run_query(
    spark: SparkSession, name: str, data_dir: str, save_to: str = ""
) -> None:
    """Run a predefined query on a dataset and show the first rows or save the result as Parquet."""
    result = all_queries()[name](spark, data_dir)
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(truncate=False)


_ADJACENCY_ARG = CliArgument("lists", "text files of user<TAB>friend,friend,...")
_REVIEW_TEXT_ARG = CliArgument("reviews", "text files of review::user::business::stars")
_BUSINESS_TEXT_ARG = CliArgument(
    "businesses", "text files of business::address::categories"
)
_RATING_TEXT_ARGS = _REVIEW_TEXT_ARG, _BUSINESS_TEXT_ARG
_BUSINESS_EXPORT_ARG = CliArgument(
    "export", _BUSINESS_TEXT_ARG.help, partial(read_businesses, on_malformed="drop")
)
_REVIEW_DELIVERY_ARG = CliArgument(
    "delivery", _REVIEW_TEXT_ARG.help, partial(read_reviews, on_malformed="drop")
)
_USER_PAIR_ARGS = CliArgument("user1", "a user id"), CliArgument(
    "user2", "another user id"
)
_REQUESTS_ARG = CliArgument(
    "requests", f"Parquet table ({schemas.PAIR_REQUESTS_SCHEMA})"
)

_ADJACENCY = _table_argument("adjacency")
_CHANGES = _table_argument("friend_changes")
_REVIEWS = _table_argument("reviews")
_BUSINESSES = _table_argument("businesses")
_FEED = _table_argument("review_feed")
_NEW_REVIEWS, _NEW_FEED, _NEW_CHANGES = map(
    _stream_argument, ("reviews", "review_feed", "friend_changes")
)

_OUTPUT_ARG = CliArgument("output", "output folder")
_MODEL_OUTPUT_ARG = CliArgument(
    "output", "new folder for the model or its results, and the report"
)
_RANKING_ARG = CliArgument("ranking", "folder for the bare ranking")
_QUARANTINE_ARG = CliArgument("quarantine", "folder for malformed lines")
_STORE_ARG = CliArgument("store", "folder of the stored tables; the first run fills it")
_STREAM_OUTPUT_ARG = CliArgument(
    "output", "folder for results and checkpoints; use it again to resume"
)

_COMMANDS = {
    "mutual-friends": CliCommand(
        friends.mutual_friends_job, _ADJACENCY_ARG, _OUTPUT_ARG, *_USER_PAIR_ARGS
    ),
    "mutual-friends-batch": CliCommand(
        friends.mutual_friends_batch_job, _ADJACENCY_ARG, _REQUESTS_ARG, _OUTPUT_ARG
    ),
    "top-mutual-friends": CliCommand(
        friends.top_mutual_friend_pairs_job, _ADJACENCY_ARG, _OUTPUT_ARG
    ),
    "top-rated": CliCommand(
        ratings.top_rated_businesses_job, *_RATING_TEXT_ARGS, _RANKING_ARG, _OUTPUT_ARG
    ),
    "locality-ratings": CliCommand(
        ratings.locality_user_ratings_job, *_RATING_TEXT_ARGS, _OUTPUT_ARG
    ),
    "top-rated-in-locality": CliCommand(
        ratings.top_rated_in_locality_job, *_RATING_TEXT_ARGS, _OUTPUT_ARG
    ),
    "load-adjacency": CliCommand(transfer.load_adjacency, _ADJACENCY_ARG, _OUTPUT_ARG),
    "load-reviews": CliCommand(
        transfer.load_reviews, _REVIEW_TEXT_ARG, _OUTPUT_ARG, _QUARANTINE_ARG
    ),
    "load-businesses": CliCommand(
        transfer.load_businesses, _BUSINESS_TEXT_ARG, _OUTPUT_ARG, _QUARANTINE_ARG
    ),
    "save-ratings": CliCommand(transfer.save_ratings, _REVIEWS, _OUTPUT_ARG),
    "export-friend-lists": CliCommand(
        transfer.export_friend_lists, _ADJACENCY, _OUTPUT_ARG
    ),
    "split-by-locality": CliCommand(
        transfer.store_reviews_by_locality,
        _REVIEWS,
        _BUSINESSES,
        _table_argument("localities"),
        _OUTPUT_ARG,
    ),
    "merge-businesses": CliCommand(
        review_updates.merge_business_export,
        _BUSINESSES,
        _BUSINESS_EXPORT_ARG,
        _STORE_ARG,
    ),
    "refresh-ratings": CliCommand(
        review_updates.refresh_average_ratings,
        _REVIEWS,
        _REVIEW_DELIVERY_ARG,
        _STORE_ARG,
    ),
    "merge-feed": CliCommand(
        review_updates.merge_review_feed, _REVIEWS, _FEED, _STORE_ARG
    ),
    "merge-friends": CliCommand(
        friend_updates.apply_friend_changes, _ADJACENCY, _CHANGES, _STORE_ARG
    ),
    "refresh-mutual-counts": CliCommand(
        friend_updates.refresh_mutual_friend_counts, _ADJACENCY, _CHANGES, _STORE_ARG
    ),
    "purge-fraud": CliCommand(
        moderation.purge_fraud_accounts,
        _ADJACENCY,
        _REVIEWS,
        _table_argument("account_verdicts"),
        _STORE_ARG,
    ),
    "merge-places": CliCommand(
        duplicates.merge_duplicate_businesses, _BUSINESSES, _REVIEWS, _STORE_ARG
    ),
    "stream-ingest-reviews": CliCommand(
        review_streams.ingest_reviews, _REVIEW_TEXT_ARG, _STREAM_OUTPUT_ARG
    ),
    "stream-top-rated": CliCommand(
        review_streams.top_rated_businesses, _NEW_REVIEWS, _STREAM_OUTPUT_ARG
    ),
    "stream-locality": CliCommand(
        review_streams.locality_ratings, _NEW_REVIEWS, _BUSINESSES, _STREAM_OUTPUT_ARG
    ),
    "stream-current-ratings": CliCommand(
        feed_streams.current_ratings, _NEW_FEED, _STREAM_OUTPUT_ARG
    ),
    "stream-daily-ratings": CliCommand(
        feed_streams.daily_ratings, _NEW_FEED, _STREAM_OUTPUT_ARG
    ),
    "stream-low-star-bursts": CliCommand(
        feed_streams.low_star_bursts, _NEW_FEED, _STREAM_OUTPUT_ARG
    ),
    "stream-sessions": CliCommand(
        feed_streams.reviewer_sessions, _NEW_FEED, _STREAM_OUTPUT_ARG
    ),
    "stream-requests": CliCommand(
        friend_streams.mutual_friend_requests,
        _stream_argument("pair_requests"),
        _ADJACENCY,
        _STREAM_OUTPUT_ARG,
    ),
    "stream-friend-counts": CliCommand(
        friend_streams.friend_counts, _NEW_CHANGES, _ADJACENCY, _STREAM_OUTPUT_ARG
    ),
    "stream-returned-adds": CliCommand(
        friend_streams.returned_adds, _NEW_CHANGES, _STREAM_OUTPUT_ARG
    ),
    "train-stars": CliCommand(
        offsets.predict_review_stars, _REVIEWS, _MODEL_OUTPUT_ARG
    ),
    "train-links": CliCommand(
        links.predict_new_links,
        _ADJACENCY,
        _table_argument("pair_requests"),
        _CHANGES,
        _MODEL_OUTPUT_ARG,
    ),
    "recommend": CliCommand(
        recommender.recommend_businesses, _REVIEWS, _MODEL_OUTPUT_ARG
    ),
    "segment": CliCommand(segments.reviewer_segments, _REVIEWS, _MODEL_OUTPUT_ARG),
    "infer-categories": CliCommand(
        categories.infer_business_category, _BUSINESSES, _REVIEWS, _MODEL_OUTPUT_ARG
    ),
    "query": CliCommand(
        _run_query,
        CliArgument("name", "one of: %(choices)s", choices=sorted(all_queries())),
        CliArgument("data_dir", "folder with one <table>.parquet per table"),
    ),
}

# Job parameters with these names are exposed as CLI options, using the job's default values.
_OPTIONS: dict[str, dict[str, Any]] = {
    "k": {"type": int, "help": "length of the ranking (default: %(default)s)"},
    "locality": {"help": "text to look for in addresses (default: %(default)s)"},
    "strict": {
        "action": "store_true",
        "help": "fail on a malformed line instead of skipping it",
    },
    "overwrite": {"action": "store_true", "help": "replace an existing output folder"},
    "single_file": {"action": "store_true", "help": "write one file, through one task"},
    "save_to": {"metavar": "FOLDER", "help": "new folder for the result"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Invalid arguments exit with a usage message before Spark starts."""
    parser = argparse.ArgumentParser(
        "kithstar", description="Friend and review analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in _COMMANDS.items():
        help_text = inspect.getdoc(command.job)
        command.describe(
            subparsers.add_parser(
                name, help=help_text.splitlines()[0], description=help_text
            )
        )
    parsed_args = vars(parser.parse_args(argv))
    _COMMANDS[parsed_args["command"]].run(build_session(), parsed_args)
